"""The two-level running scan equals a sequential pass, for any block size."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.one_of(st.none(), st.floats(min_value=-50, max_value=50, allow_nan=False), st.just(float("nan"))),
    ),
    min_size=1,
    max_size=60,
)


def _model(rows, inclusive):
    seen: dict[str, list] = {}
    out = []
    for seq, (key, v) in enumerate(rows):
        hist = seen.setdefault(key, [])
        frame = hist + [v] if inclusive else list(hist)
        vals = [x for x in frame if x is not None]
        s = None
        if vals:
            s = sum(vals)
        mx = None
        if vals:
            mx = float("nan") if any(math.isnan(x) for x in vals) else max(vals)
        out.append((seq, key, len(vals), s, vals[-1] if vals else None, vals[0] if vals else None, mx))
        hist.append(v)
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=25, deadline=None)
@given(rows=ROWS, block=st.integers(min_value=1, max_value=8), inclusive=st.booleans())
def test_running_matches_sequential(spark, rows, block, inclusive):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k string, v double")
    v = F.col("v")
    out = running(
        df,
        ["k"],
        ["seq"],
        [Agg("n", "count", v), Agg("s", "sum", v), Agg("last", "last", v), Agg("first", "first", v), Agg("mx", "max", v)],
        inclusive=inclusive,
        block_size=block,
    ).orderBy("seq").collect()
    expected = _model(rows, inclusive)
    for got, exp in zip(out, expected):
        assert got["n"] == exp[2]
        for name, e in zip(["s", "last", "first", "mx"], exp[3:]):
            assert _same(got[name], e), (name, got, exp)


def test_global_running_max_spans_blocks(spark):
    ts = [5, 3, 9, 1, 12, 2, 2, 15, 0]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "seq long, t long")
    out = running(df, [], ["seq"], [Agg("m", "max", F.col("t"))], inclusive=False, block_size=2).orderBy("seq").collect()
    assert [r["m"] for r in out] == [None, 5, 5, 9, 9, 12, 12, 12, 15]


def test_hot_key_matches_plain_window(spark):
    from pyspark.sql import Window

    # A third of the rows on one key, the rest spread over many keys.
    df = spark.range(0, 30000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("k"),
        (F.sin(F.col("id")) * 20).alias("v"),
    )
    got = running(
        df, ["k"], ["seq"], [Agg("prev", "last", F.col("v")), Agg("s", "sum", F.col("v"))], inclusive=False, block_size=512
    )
    w = Window.partitionBy("k").orderBy("seq")
    plain = df.select(
        "seq",
        F.lag("v").over(w).alias("prev"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("s"),
    )
    a = {r["seq"]: (r["prev"], r["s"]) for r in got.select("seq", "prev", "s").collect()}
    b = {r["seq"]: (r["prev"], r["s"]) for r in plain.collect()}
    assert a.keys() == b.keys()
    for seq, (p, s) in b.items():
        assert _same(a[seq][0], p) and (s is None and a[seq][1] is None or math.isclose(a[seq][1], s, rel_tol=1e-9, abs_tol=1e-6))
