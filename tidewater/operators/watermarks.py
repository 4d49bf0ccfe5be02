"""Event-time watermarks replayed over stored data in arrival order.

A streaming watermark is "highest event time seen so far, minus a delay".
Over a stored table that value is known exactly for every row: it is the
running maximum of the event time over all rows that arrived earlier.  A row
is late for a window whose end is at or before that watermark; it is dropped
from that window only, still counts in its other windows, and still moves the
watermark forward.

The running maximum runs over the whole table in arrival order.  It goes
through the two-level running scan with no key, so it is computed per block
of arrival offsets in parallel and only the per-block maxima (one row per
block) meet in a single task.

Variants:

* bounded disorder: watermark = max - delay;
* ascending timestamps: watermark = max - 1 ms, so any row for a window that
  already ended is late;
* punctuated: only marker rows (for example one sensor) move the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running
from tidewater.operators.windows import floor_to, sliding_starts, to_ts


def with_max_seen(
    df: DataFrame, time_col: str = "timestamp", order: str = "seq", marker: Column | None = None,
    out_col: str = "_max_seen",
) -> DataFrame:
    """Add the highest event time among rows that arrived before each row.

    With ``marker``, only rows where the marker is true count.
    """
    value = F.col(time_col) if marker is None else F.when(marker, F.col(time_col))
    return running(df, [], [order], [Agg(out_col, "max", value)], inclusive=False)


def on_time(window_end: Column, max_seen: Column, delay_seconds: float) -> Column:
    """True when the window is still open for the row.

    The window is closed once its last instant (end - 1 ms) is at or before
    the watermark (max_seen - delay); epoch values are whole seconds.
    """
    end_ms = window_end * F.lit(1000)
    watermark_ms = max_seen * F.lit(1000) - F.lit(int(round(delay_seconds * 1000)))
    return max_seen.isNull() | (end_ms - F.lit(1) > watermark_ms)


def tumbling_with_watermark(
    df: DataFrame, size: int = 10, delay_seconds: float = 1.0, time_col: str = "timestamp", order: str = "seq",
    marker: Column | None = None,
) -> DataFrame:
    """Rows with their tumbling window and whether the watermark kept them."""
    seen = with_max_seen(df, time_col, order, marker)
    start = floor_to(F.col(time_col), size)
    return seen.withColumn("_wstart", start).withColumn(
        "_kept", on_time(F.col("_wstart") + F.lit(size), F.col("_max_seen"), delay_seconds)
    )


def tumbling_counts_dropping_late(
    df: DataFrame, size: int = 10, delay_seconds: float = 1.0, key: str = "id", time_col: str = "timestamp",
    order: str = "seq", value_col: str = "temperature",
) -> DataFrame:
    """Per key and tumbling window, rows with a value that the watermark kept."""
    rows = tumbling_with_watermark(df.select(order, key, time_col, value_col), size, delay_seconds, time_col, order)
    return (
        rows.where("_kept")
        .groupBy(key, "_wstart")
        .agg(F.count(value_col).alias("cnt"))
        .select(key, to_ts(F.col("_wstart")).alias("window_start"), "cnt")
    )


def late_rows(
    df: DataFrame, size: int = 10, delay_seconds: float = 1.0, key: str = "id", time_col: str = "timestamp",
    order: str = "seq",
) -> DataFrame:
    """The rows that a tumbling window with this watermark drops as late."""
    rows = tumbling_with_watermark(df.select(order, key, time_col), size, delay_seconds, time_col, order)
    return rows.where(~F.col("_kept")).select(
        order, key, time_col, to_ts(F.col("_wstart")).alias("window_start")
    )


def loss_per_delay(
    df: DataFrame, size: int = 10, longest: int = 300, key: str = "id", time_col: str = "timestamp", order: str = "seq"
) -> DataFrame:
    """Rows and whole windows that tumbling counts lose at each delay of 0 to ``longest`` seconds.

    A row is lost at every delay up to its lateness, the time by which the
    highest event time before it had passed its window's end; a window is lost
    up to the smallest lateness of its rows.  One pass gives all delays.
    """
    seen = with_max_seen(df.select(order, key, time_col), time_col, order)
    start = floor_to(F.col(time_col), size)
    late = F.greatest(F.lit(-1), F.least(F.lit(longest), F.coalesce(F.col("_max_seen") - start - size, F.lit(-1))))
    rows = seen.select(key, start.alias("_wstart"), late.cast("int").alias("late"))
    # Latenesses are cut to the range asked for, so a window lists few of them.
    windows = rows.groupBy(key, "_wstart", "late").agg(F.count(F.lit(1)).alias("n")).groupBy(key, "_wstart").agg(
        F.min("late").alias("least"), F.collect_list(F.struct("late", "n", F.lit(0).cast("long").alias("w"))).alias("rows")
    )
    whole = F.struct(F.col("least").alias("late"), F.lit(0).cast("long").alias("n"), F.lit(1).cast("long").alias("w"))
    lost = windows.select(F.inline(F.concat("rows", F.array(whole)))).where("late >= 0")
    delays = df.sparkSession.range(longest + 1).select(F.col("id").cast("int").alias("late"), F.lit(0).alias("n"), F.lit(0).alias("w"))
    totals = lost.unionByName(delays).groupBy("late").agg(F.sum("n").alias("n"), F.sum("w").alias("w"))
    up = Window.orderBy(F.desc("late"))
    return totals.select(
        F.col("late").alias("delay_s"), F.sum("n").over(up).alias("lost_readings"), F.sum("w").over(up).alias("lost_windows")
    )


def sliding_min_dropping_late(
    df: DataFrame, size: int = 10, slide: int = 3, delay_seconds: float = 1.0, key: str = "id",
    time_col: str = "timestamp", order: str = "seq", value_col: str = "temperature",
    marker: Column | None = None,
) -> DataFrame:
    """Least value per key and sliding window over the rows the watermark kept."""
    seen = with_max_seen(df.select(order, key, time_col, value_col), time_col, order, marker)
    v = F.col(value_col)
    kept = seen.where(v.isNotNull() & ~F.isnan(v))
    win = kept.withColumn("_wstart", F.explode(sliding_starts(time_col, size, slide)))
    win = win.where(on_time(F.col("_wstart") + F.lit(size), F.col("_max_seen"), delay_seconds))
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
