"""Wide sliding windows equal a comparison of every row with every window."""

from __future__ import annotations

import random

import pytest

from tidewater.operators import windows


def _windows(rows: list[tuple], size: int, slide: int) -> dict:
    held = {}
    for key, t, v in rows:
        for start in range((t - size) // slide * slide, t + 1, slide):
            if start <= t < start + size:
                held.setdefault((key, start), []).append(v)
    return held


@pytest.mark.parametrize(("size", "slide"), [(10, 3), (12, 4), (7, 7), (3, 5), (60, 1), (40, 15)])
def test_ranges_distinct_values_and_counts(spark, size, slide):
    rng = random.Random(size * slide)
    rows = [(rng.choice("ab"), rng.choice([rng.randrange(-90, 90), rng.randrange(900, 930)]), float(rng.randrange(25))) for _ in range(150)]
    rows += rows[:20]
    df = spark.createDataFrame([*rows, ("a", 5, None), ("c", 5, None)], "k string, t long, v double")
    held = _windows(rows, size, slide)
    got = windows.sliding_range(df.union(spark.createDataFrame([("a", 6, float("nan"))], df.schema)), "k", "t", "v", size, slide)
    assert sorted(map(tuple, got.select("k", "window_start", "low", "high").collect())) == sorted((*w, min(v), max(v)) for w, v in held.items())
    by_end = {}
    for k, t, v in rows:
        for end in range(t // slide * slide, t + size + slide, slide):
            if end - size <= t < end:
                by_end.setdefault((k, end), []).append(v)
    got = windows.sliding_distinct(df, "k", "v", "t", size, slide).collect()
    assert sorted(map(tuple, got)) == sorted((*w, len(set(v))) for w, v in by_end.items())
    got = windows.sliding_counts(df.where("v IS NOT NULL"), "k", "t", size, slide).collect()
    assert sorted(map(tuple, got)) == sorted((*w, len(v)) for w, v in by_end.items())


def _rows_moved(df) -> int:
    """Rows that all shuffles of ``df`` wrote together."""
    df.collect()

    def below(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return below(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return below(node.plan())
        written = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        return (written.get().value() if written.isDefined() else 0) + sum(below(children.apply(i)) for i in range(children.size()))

    return below(df._jdf.queryExecution().executedPlan())


def test_ranges_pass_on_few_panes(spark):
    """Readings are moved once, and after that only the panes that may hold an extreme; a missing key is a key."""
    rng = random.Random(1)
    rows = [(key, t, float(rng.randrange(1000))) for key in ("a", None) for t in range(0, 3600, 2)]
    found = windows.sliding_range(spark.createDataFrame(rows, "k string, t long, v double"), "k", "t", "v", 600, 10)
    held = _windows(rows, 600, 10)
    assert {(r.k, r.window_start): (r.low, r.high) for r in found.collect()} == {w: (min(v), max(v)) for w, v in held.items()}
    panes = len({(k, t // 10) for k, t, _ in rows})
    assert _rows_moved(found) < len(rows) + panes
