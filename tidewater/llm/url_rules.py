"""Allow and block rules for URLs, carried over to aliases.

A rule names a host and the beginning of a path; it fits the host and all its
subdomains, and the longest fitting rule decides.  URLs that no rule fits take
over what rules say of their aliases: pages connected by canonical links and
redirects, or by addresses that differ only in fragment or scheme.  Among the
aliases an explicit allow comes before a block.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components, spread_key
from tidewater.llm.storage import stored

# Links that declare another address of the same page: canonical links and refresh redirects.
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

# Character references that addresses in attributes are written with; the ampersand comes last.
REFERENCES = [("/", r"&(?:sol|#0*47|#[xX]0*2[fF]);"), (":", r"&(?:colon|#0*58|#[xX]0*3[aA]);"), ("=", r"&(?:equals|#0*61|#[xX]0*3[dD]);"), ("&", r"&(?:amp|AMP|#0*38|#[xX]0*26);")]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """The URL without scheme and fragment, its host lower-cased; null where there is no ``://``."""
    query = F.regexp_extract(url, r"(?s)^[^#]*?://[^/?#]*[^?#]*(\?[^#]*)", 1)
    return F.when(url.contains("://"), F.concat(url_host(url), url_path(url), query))


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")

    def take(taken: Column, step: Column) -> Column:
        up = F.when(F.size(taken) > 1, F.slice(taken, 1, F.size(taken) - 1)).otherwise(taken)
        return F.when(step == "..", up).when(step == ".", taken).otherwise(F.concat(taken, F.array(step)))

    return F.array_join(F.aggregate(steps, F.array().cast("array<string>"), take), "/")


def resolved(target: Column, url: Column) -> Column:
    """The absolute URL that ``target`` means on the page at ``url``."""
    root, path = F.concat(F.lit("http://"), url_host(url)), url_path(url)
    own = F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    rest = F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.regexp_extract(path, r"(?s)^(.*)/", 1), F.lit("/"))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(root, _without_dots(own), rest))
        .when(target.startswith("?"), F.concat(root, path, target))
        .when(target.startswith("#"), url)
        .otherwise(F.concat(root, _without_dots(F.concat(folder, own)), rest))
    )


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, decision`` for every different host and path that a rule fits.

    Each host looks up its own name and those above it, so the work doesn't grow
    with the number of rules.
    """
    places = urls.select("host", "path").where("host != ''").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    looked = places.withColumn("above", F.explode(above)).join(rules, F.col("above") == F.col("rule_host"))
    name = F.concat("rule_host", "rule_path")
    return (
        looked.where(F.col("path").startswith(F.col("rule_path")))
        .groupBy(F.col("host").alias("of_host"), F.col("path").alias("of_path"))
        .agg(F.max(F.struct(F.length(name).alias("length"), (F.col("decision") == "allow").alias("allows"), name.alias("rule"))).alias("best"))
        .select("of_host", "of_path", "best.rule", F.when(F.col("best.allows"), "allow").otherwise("block").alias("decision"))
    )


def unescaped(link: Column) -> Column:
    """The link with its character references replaced."""
    for character, reference in REFERENCES:
        link = F.regexp_replace(link, reference, character)
    return link


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs of addresses that pages declare to be the same, by canonical link or redirect."""
    targets = F.concat(F.regexp_extract_all("html", F.lit(CANONICAL), 1), F.regexp_extract_all("html", F.lit(REFRESH), 1))
    found = pages.where(F.col("html").isNotNull()).select("url", F.explode(targets).alias("link")).withColumn("target", unescaped(F.col("link")))
    return found.select(address(F.col("url")).alias("a"), address(resolved(F.col("target"), F.col("url"))).alias("b"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` are (allow or block, host, path).  ``rule`` is null where none
    fits.  A URL that neither a rule nor an alias decides is allowed, and so is
    a null one.  Repeated pages each get a row; an empty table gives none.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame(rules, "decision string, rule_host string, rule_path string")
    url = F.col("url")
    urls = stored(pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), address(url).alias("address")), "urls")
    fits = fitting_rules(urls, table)
    same_place = spread_key(F.struct("host", "path")) == spread_key(F.struct("of_host", "of_path"))
    judged = urls.join(fits, same_place, "left")
    aliases = connected_components(alias_links(pages))
    group = F.coalesce("component", "address")
    grouped = stored(
        judged.join(aliases, spread_key("address") == spread_key("node"), "left").select("page_id", "host", "path", "rule", "decision", group.alias("alias_group")),
        "judged-urls",
    )
    # "allow" sorts before "block".
    passed_on = grouped.where("decision IS NOT NULL").groupBy(F.col("alias_group").alias("decided")).agg(F.min("decision").alias("inherited"))
    return grouped.join(passed_on, spread_key("alias_group") == spread_key("decided"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decision", "inherited", F.lit("allow")).alias("verdict")
    )
