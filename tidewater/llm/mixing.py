"""Mixing sources to target word counts by entropy balancing.

Each source gets a target.  Of all document rates that meet it, those closest
to 1 in relative entropy, none above a cap, are ``min(cap, exp(tilt * size))``
with one tilt per source.  Newton steps on the dual find all tilts at once,
each step one aggregation over (source, size) counts.  Rates become whole
copies: sizes are rounded from the largest down and each passes its error on.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.numbering import number_rows
from tidewater.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# A source is done when its expected words are this close to its target, relatively.
TOLERANCE = 1e-7
# Halving alone settles a tilt within so many steps; Newton steps need about eight.
MOST_STEPS = 80


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Targets of all sources: ``source, source_size, target``.

    Sources in code-point order, null last, take the weights in turn.  They
    share ``share`` times all words by weight; what exceeds ``cap`` times a
    source's own words is shared again among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    table = stored(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).withColumn("weight", weight), "source-weights")
    limit = F.col("source_size") * F.lit(float(cap))
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words per unit of weight
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        filled, open_weight = table.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        raised = (share * total - (filled or 0.0)) / open_weight
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return table.select("source", "source_size", F.least(limit, F.col("weight") * F.lit(level)).alias("target"))


def balance_rates(sizes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """Rate of every (source, size) so that each source's expected words meet its target."""
    classes = stored(
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
            sizes["source"], "size", "n", "source_size", "target",
            (F.col("size") / F.max("size").over(Window.partitionBy(sizes["source"]))).alias("scaled"),
        ),
        "size-classes",
    )
    # A source at its cap takes every document at the cap; one without words has nothing to solve.
    solved = (F.col("source_size") == 0) | (F.col("target") >= F.col("source_size") * cap * (1 - 1e-12))
    tilts = targets.select(
        F.col("source").alias("of"), F.when(solved, F.lit(float("inf"))).otherwise(F.lit(0.0)).alias("tilt"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), solved.alias("done"),
    )
    rate = F.when(F.col("tilt") == float("inf"), F.lit(float(cap))).otherwise(
        F.least(F.lit(float(cap)), F.exp(F.least(F.col("tilt") * F.col("scaled"), F.lit(50.0))))
    )
    for _ in range(MOST_STEPS):
        tilts = stored(tilts, "tilts")
        if tilts.where(~F.col("done")).isEmpty():
            break
        words = F.col("n") * F.col("size") * rate
        sums = (
            classes.join(tilts, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of", "tilt", "low", "high", "done")
            .agg(
                F.sum(words).alias("words"), F.max("target").alias("target"),
                F.sum(F.when(rate < cap, words * F.col("scaled")).otherwise(0.0)).alias("slope"),
            )
        )
        gap = F.log(F.col("words") / F.col("target"))
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - gap * F.col("words") / F.greatest(F.col("slope"), F.lit(1e-300))
        inside = (newton > low) & (newton < high)
        halved = (
            F.when(low == float("-inf"), F.least(F.col("tilt") * 2, F.lit(-1.0)))
            .when(high == float("inf"), F.greatest(F.col("tilt") * 2, F.lit(1.0)))
            .otherwise((low + high) / 2)
        )
        near = F.abs(gap) < TOLERANCE
        tilts = sums.select(
            "of", F.when(F.col("done") | near, F.col("tilt")).when(inside, newton).otherwise(halved).alias("tilt"),
            low.alias("low"), high.alias("high"), (F.col("done") | near).alias("done"),
        )
    return classes.join(tilts, F.col("source").eqNullSafe(F.col("of"))).select("source", "size", "n", "source_size", "target", rate.alias("rate"))


def round_copies(rates: DataFrame, cap: int) -> DataFrame:
    """Whole copies for every (source, size): ``copies`` for each document and one more for ``extra`` of them."""

    def carry(source: pd.DataFrame) -> pd.DataFrame:
        source = source.sort_values("size", ascending=False)
        copies, owed = [], 0.0
        for size, n, rate in zip(source["size"], source["n"], source["rate"]):
            owed += size * n * rate
            taken = min(max(round(owed / size), 0), cap * n) if size else 0
            owed -= taken * size
            copies.append(taken)
        return source.assign(copies=[c // n for c, n in zip(copies, source["n"])], extra=[c % n for c, n in zip(copies, source["n"])])

    schema = "source string, size long, n long, source_size long, target double, rate double, copies long, extra long"
    return rates.groupBy("source").applyInPandas(carry, schema)


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: int = 2
) -> DataFrame:
    """How often the mix takes each document.

    Columns: ``doc_id, size`` (words; a null text has none), ``source_size,
    target`` (words of its source), ``taken`` (copies times size), ``copies``.
    No document is taken more than ``cap`` times.  Documents of one source and
    size take their copies by hash of the id, so reruns agree.  Documents
    without words are not taken.  An empty table gives an empty mix.
    """
    docs = stored(
        documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "word-counts",
    )
    sizes = stored(docs.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    targets = source_targets(sizes, weights, share, cap)
    plan = round_copies(balance_rates(sizes, targets, cap), cap).withColumnsRenamed({"source": "of", "size": "words"})
    placed = number_rows(docs.withColumn("draw", F.xxhash64("doc_id")), ["source", "size"], ["draw", "doc_id"], "place")
    copies = F.col("copies") + F.when(F.col("place") < F.col("extra"), 1).otherwise(0)
    return placed.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("words"))).select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )


def repeat_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as the mix takes them: a row for each copy, none for those left out.

    Rows that repeat an id are taken alike; those without an id count as repeating one.
    """
    taken = mix.where("copies > 0").dropDuplicates(["doc_id"])
    times = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    copies = taken.select(F.col("doc_id").alias("mixed_id"), times.alias("time"))
    repeated = documents.join(copies, documents["doc_id"].eqNullSafe(copies["mixed_id"]))
    return repeated.select(*[documents[f"`{c}`"] for c in documents.columns])
