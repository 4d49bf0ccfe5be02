"""Event-time windows on epoch-second columns.

Windows are aligned to the epoch: a tumbling window of ``size`` seconds
starts at a multiple of ``size``; a sliding window of ``size`` / ``slide``
starts at every multiple of ``slide``.  Bounds are computed arithmetically
from the epoch column, so no timestamp conversion sits in the hot path.

Wide sliding windows (one hour sliding by five seconds puts each row in 720
windows) are never expanded row by row.  ``sliding_counts`` first counts rows
per pane, turns each pane into a +count / -count step at the first and past
the last window end that contains it, runs a per-key sum over the steps, and
only then expands each constant stretch to its window ends.  The work after
the pane count is proportional to the output, whatever the overlap ratio.
``sliding_distinct`` does the same with the stretches in which a value is
present, and ``sliding_range`` joins two running extremes per stretch.  Expanded
windows are never hashed or sorted, only given.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.dealing import dealt, parts_for


def floor_to(c: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``c`` (also for negative values)."""
    return c - F.pmod(c, F.lit(step))


def tumbling_start(time_col: str, size: int) -> Column:
    return floor_to(F.col(time_col), size)


def sliding_starts(time_col: str, size: int, slide: int) -> Column:
    """Array of the starts of every ``size`` / ``slide`` window containing the row."""
    t = F.col(time_col)
    last = floor_to(t, slide)
    n = (size + slide - 1) // slide
    first = last - F.lit((n - 1) * slide)
    starts = F.sequence(first, last, F.lit(slide).cast("long"))
    return F.filter(starts, lambda s: s > t - F.lit(size))


def with_sliding_windows(df: DataFrame, time_col: str, size: int, slide: int, start_col: str = "_wstart") -> DataFrame:
    """One row per (row, window containing it); fine for small ``size / slide``."""
    return df.withColumn(start_col, F.explode(sliding_starts(time_col, size, slide)))


# Epoch seconds that a timestamp, kept in microseconds, can hold.
LAST_SECOND = (2**63 - 1) // 10**6


def to_ts(c: Column) -> Column:
    """Timestamp of epoch seconds; null beyond the range of timestamps."""
    return F.when(c.between(-LAST_SECOND, LAST_SECOND), F.timestamp_seconds(c))


def tumbling_count(
    df: DataFrame, key: str, time_col: str, size: int, count_col: Column, out: str = "cnt"
) -> DataFrame:
    """Rows per key per tumbling window: ``(key, window_start, cnt)``."""
    return (
        df.groupBy(key, tumbling_start(time_col, size).alias("_ws"))
        .agg(F.count(count_col).alias(out))
        .select(key, to_ts(F.col("_ws")).alias("window_start"), out)
    )


def sliding_min(
    df: DataFrame, key: str, time_col: str, value_col: str, size: int, slide: int
) -> DataFrame:
    """Least non-null, non-NaN value per key per sliding window."""
    v = F.col(value_col)
    kept = df.select(key, time_col, value_col).where(v.isNotNull() & ~F.isnan(v))
    win = with_sliding_windows(kept, time_col, size, slide)
    return (
        win.groupBy(key, "_wstart")
        .agg(F.min(value_col).alias("min_temp"))
        .select(
            key,
            to_ts(F.col("_wstart")).alias("window_start"),
            to_ts(F.col("_wstart") + F.lit(size)).alias("window_end"),
            "min_temp",
        )
    )


# Panes with which ``sliding_range`` compares each one before passing it on.  More would
# hold back a few more panes, but each pane costs as many comparisons.
NEAR_PANES = 8


def sliding_range(df: DataFrame, key: str, time_col: str, value_col: str, size: int, slide: int) -> DataFrame:
    """Least and greatest non-null, non-NaN value per key per sliding window, for any overlap.

    Gives ``(key, window_start, low, high)`` in epoch seconds.  Time is cut into
    blocks as long as a window, so a window is the end of one block and the
    beginning of the next: its extremes are those running backwards from the
    block's end and those running forwards from the next one's beginning.  Each
    value is looked at twice, not once per window.  A pane that is neither lower
    nor higher than the few before it changes no extreme and is not passed on.  A
    task holds one block of a key at a time, at most ``size / gcd(size, slide)`` panes.
    """
    g = gcd(size, slide)
    v = F.col(value_col)
    kept = df.select(key, floor_to(F.col(time_col), g).alias("_p"), v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    p, block = F.col("_p"), F.col("_block")
    own = floor_to(p, size)
    panes = dealt(kept, key, own).groupBy(key, own.alias("_own"), "_p").agg(F.min("_v").alias("low"), F.max("_v").alias("high"))
    in_time = Window.partitionBy(key, "_own").orderBy("_p")

    def side(of_block: Column, ending: bool, first: int, last: int) -> Column:
        near = in_time.rowsBetween(first, last)
        further = (F.col("low") < F.min("low").over(near)) | (F.col("high") > F.max("high").over(near))
        return F.when(F.coalesce(further, F.lit(True)), F.struct(of_block.alias("_block"), F.lit(ending).alias("_ending")))

    # A pane serves the windows that start in its own block, and those that start in the block before.
    sides = F.array(side(F.col("_own"), True, 1, NEAR_PANES), side(F.col("_own") - size, False, -NEAR_PANES, -1))
    served = panes.select(key, "_p", "low", "high", sides.alias("_sides"))
    placed = dealt(served.select(key, "_p", "low", "high", F.inline(F.array_compact("_sides"))), key, "_block")

    # Backwards through the own block, forwards through the other.
    order = Window.partitionBy(key, "_block", "_ending").orderBy(F.when(F.col("_ending"), -p).otherwise(p))
    so_far, following = order.rowsBetween(Window.unboundedPreceding, Window.currentRow), F.lead("_p").over(order)
    # First and last start of the windows for which this pane is the last one that counts.
    first = F.when(F.col("_ending"), F.coalesce(following + g, block)).otherwise(p - size + g)
    last = F.when(F.col("_ending"), p).otherwise(F.coalesce(following - size, block + size - g))
    both = placed.select(
        key, "_block", "_ending", F.min("low").over(so_far).alias("low"), F.max("high").over(so_far).alias("high"),
        floor_to(first + slide - 1, slide).alias("_first"), last.alias("_last"),
        # Windows that start after the block's latest pane hold nothing of the block.
        F.when(F.col("_ending") & F.lag("_p").over(order).isNull(), floor_to(p + g + slide - 1, slide)).alias("_none"),
    )
    # From the start ``_s`` on, a side has these extremes.
    found = F.when(F.col("_first") <= F.col("_last"), F.struct(F.col("_first").alias("_s"), "low", "high"))
    none = F.when(F.col("_none") < block + size, F.struct(F.col("_none").alias("_s"), F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high")))
    changes = both.select(key, "_block", "_ending", F.inline(F.array_compact(F.array(found, none))))
    starts = Window.partitionBy(key, "_block").orderBy("_s")
    now = starts.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    extremes = F.struct("low", "high")
    stretches = changes.select(
        key, "_s", F.coalesce(F.lead("_s").over(starts), block + size).alias("_next"),
        F.last(F.when(F.col("_ending"), extremes), ignorenulls=True).over(now).alias("_a"),
        F.last(F.when(~F.col("_ending"), extremes), ignorenulls=True).over(now).alias("_b"),
    ).where("_s < _next")
    low, high = F.least("_a.low", "_b.low").alias("low"), F.greatest("_a.high", "_b.high").alias("high")
    each = F.explode(F.sequence("_s", F.col("_next") - 1, F.lit(slide).cast("long"))).alias("window_start")
    return stretches.select(key, "_s", "_next", low, high).where("low IS NOT NULL").select(key, each, "low", "high")


def _window_ends(t: Column, size: int, slide: int, width: int = 1) -> tuple[Column, Column]:
    """First and last end of the windows that hold the ``width`` seconds from ``t`` on."""
    return floor_to(t + F.lit(width + slide - 1), slide), floor_to(t + F.lit(size), slide)


def _levels(spans: DataFrame, key: str, slide: int, parts: int | None = None) -> DataFrame:
    """Sum of ``_n`` over the ``(key, _first, _after, _n)`` spans that hold a window end, wherever it is positive.

    A span holds the ends from ``_first`` on and before ``_after``.  The spans of
    one key should be few per pane: a number bounded by the time span over the
    pane width, not by the data volume.
    """
    n = F.col("_n")
    up_and_down = F.inline(F.array(F.struct(F.col("_first").alias("_e"), n.alias("_d")), F.struct(F.col("_after").alias("_e"), (-n).alias("_d"))))
    w = Window.partitionBy(key).orderBy("_e")
    # All steps at one end count together; the last of them leads to the next end.
    levels = dealt(spans, key, parts=parts).select(key, up_and_down).select(
        key,
        "_e",
        F.sum("_d").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("cnt"),
        F.lead("_e").over(w).alias("_next"),
    ).where((F.col("cnt") > 0) & (F.col("_e") < F.col("_next")))
    ends = F.sequence(F.col("_e"), F.col("_next") - F.lit(slide), F.lit(slide).cast("long"))
    return levels.select(key, F.explode(ends).alias("window_end"), F.col("cnt").cast("bigint").alias("cnt"))


def pane_counts(df: DataFrame, key: str, time_col: str, size: int, slide: int, parts: int | None = None) -> DataFrame:
    """Rows per key and pane, ``(key, pane, n)``: what ``sliding_counts`` needs to know of the rows.

    ``pane`` is the pane's first second.  Counts of parts of a table can be put together.
    """
    rows = df.select(key, floor_to(F.col(time_col), gcd(size, slide)).alias("pane"))
    return dealt(rows, key, "pane", parts=parts).groupBy(key, "pane").agg(F.count(F.lit(1)).alias("n"))


def counts_from_panes(panes: DataFrame, key: str, size: int, slide: int, parts: int | None = None) -> DataFrame:
    """``sliding_counts`` of the rows behind ``pane_counts``."""
    first, last = _window_ends(F.col("pane"), size, slide, gcd(size, slide))
    spans = panes.where(first <= last).select(key, first.alias("_first"), (last + F.lit(slide)).alias("_after"), F.col("n").alias("_n"))
    return _levels(spans, key, slide, parts)


def sliding_counts(df: DataFrame, key: str, time_col: str, size: int, slide: int) -> DataFrame:
    """Rows per key per sliding window, as ``(key, window_end, cnt)`` in epoch seconds.

    Window ends are the multiples of ``slide``; window ``e`` holds the rows
    with ``e - size <= t < e``.  Exact for any ``size`` and ``slide``.
    Larger tables are dealt in more parts, so that a task can also sort its windows.
    """
    parts = parts_for(df)
    return counts_from_panes(pane_counts(df, key, time_col, size, slide, parts), key, size, slide, parts)


def sliding_distinct(df: DataFrame, key: str, value_col: str, time_col: str, size: int, slide: int) -> DataFrame:
    """Different non-null values per key per sliding window, as ``(key, window_end, cnt)``; exact.

    An appearance of a value counts until the windows that hold its next one
    begin, so no window counts it twice.  Appearances are ordered per key and
    value; a busy key is split by its values.
    """
    pane = floor_to(F.col(time_col), gcd(size, slide)).alias("_p")
    parts = parts_for(df)
    seen = dealt(df.select(key, value_col, pane).where(F.col(value_col).isNotNull()), key, value_col, parts=parts)
    # One appearance of each value per pane is enough.
    panes = seen.groupBy(key, value_col, "_p").agg(F.count(F.lit(1)))
    first, last = _window_ends(F.col("_p"), size, slide, gcd(size, slide))
    spans = panes.select(key, value_col, first.alias("_first"), (last + F.lit(slide)).alias("_after")).where("_first < _after")
    following = F.lead("_first").over(Window.partitionBy(key, value_col).orderBy("_first", "_after"))
    cut = spans.select(key, "_first", F.least("_after", following).alias("_after")).where("_first < _after")
    # A busy key has many values with the same span.
    alike = dealt(cut, key, "_first", "_after", parts=parts).groupBy(key, "_first", "_after").agg(F.count(F.lit(1)).alias("_n"))
    return _levels(alike, key, slide, parts)


def top_n_per_window(
    counts: DataFrame, window_col: str, key: str, n: int, count_col: str = "cnt"
) -> DataFrame:
    """Ranks 1..n per window by count descending, ties to the lower key."""
    w = Window.partitionBy(window_col).orderBy(F.col(count_col).desc(), F.col(key).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
