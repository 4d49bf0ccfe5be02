from __future__ import annotations

import pytest

from tidewater.llm.url_rules import alias_links, judge_urls

PAGES = "page_id long, url string, html string"
TARGETS = {
    "https://other.test/x": "other.test/x", "//other.test/x": "other.test/x", "/x/../y?q=/../": "h.test/y?q=/../", "?id=3": "h.test/a/b?id=3",
    "next.html": "h.test/a/next.html", "./next.html#top": "h.test/a/next.html", "../up/": "h.test/up/", "../../..": "h.test/", "go?to=http://z.test/": "h.test/a/go?to=http://z.test/",
    "?a=1&amp;b=2&#38;c&#x3D;3": "h.test/a/b?a=1&b=2&c=3", "&#x2F;x?&amp;amp;": "h.test/x?&amp;",
    "#top": "h.test/a/b?old", "mailto:me": None,
}


def refresh(target):
    return f'<meta http-equiv="refresh" content="0; url={target}">'


def test_targets_are_resolved_against_their_page(spark):
    pages = spark.createDataFrame([(i, "http://H.test/a/b?old#f", refresh(t)) for i, t in enumerate(TARGETS)], PAGES).coalesce(1)
    assert [tuple(r) for r in alias_links(pages).collect()] == [("h.test/a/b?old", b) for b in TARGETS.values()]
    bare = spark.createDataFrame([(1, "http://h.test", refresh("next.html"))], PAGES)
    assert alias_links(bare).first()["b"] == "h.test/next.html"


@pytest.mark.parametrize(("target", "aim", "rule"), [("next.html", "http://h.test/a/next.html", ("block", "h.test", "/a/next")), ("//bad.test/old", "http://bad.test/old", ("block", "bad.test", "/"))])
def test_relative_redirects_pass_verdicts_on(spark, target, aim, rule):
    pages = spark.createDataFrame([(1, "http://h.test/a/b", refresh(target)), (2, aim, "")], PAGES)
    assert {r["page_id"]: r["verdict"] for r in judge_urls(pages, [rule]).collect()} == {1: "block", 2: "block"}
