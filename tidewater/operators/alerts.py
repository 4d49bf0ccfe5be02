"""Per-sensor alerts computed in arrival order.

All alerts look at a sensor's rows in ``seq`` order.  The previous value of a
sensor comes from the skew-safe running scan, so a sensor holding a large
share of the readings is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running


def kept_values(df: DataFrame, value_col: str = "temperature") -> DataFrame:
    """Rows whose value is neither null nor NaN."""
    v = F.col(value_col)
    return df.where(v.isNotNull() & ~F.isnan(v))


def with_previous(
    df: DataFrame,
    key: str = "id",
    order: str = "seq",
    value_col: str = "temperature",
    prev_col: str = "prev_temperature",
    initial: float | None = None,
) -> DataFrame:
    """Add the key's previous value in ``order`` (``initial`` for its first row)."""
    out = running(df, [key], [order], [Agg(prev_col, "last", F.col(value_col))], inclusive=False)
    if initial is not None:
        out = out.withColumn(prev_col, F.coalesce(F.col(prev_col), F.lit(float(initial))))
    return out


def jumped(threshold: float, value_col: str = "temperature", prev_col: str = "prev_temperature") -> Column:
    """Whether a value differs from the previous one by more than ``threshold``; false without a previous one."""
    diff = F.abs(F.col(value_col) - F.col(prev_col))
    # Spark orders NaN above every number; Infinity - Infinity is never a jump.
    return F.col(prev_col).isNotNull() & ~F.isnan(diff) & (diff > F.lit(threshold))


def jump_alerts(
    df: DataFrame,
    threshold: float = 10.0,
    key: str = "id",
    order: str = "seq",
    value_col: str = "temperature",
    initial: float | None = None,
) -> DataFrame:
    """Rows whose value differs from the key's previous kept value by more than ``threshold``.

    Null and NaN values are skipped.  With ``initial=None`` a key's first row
    never alerts; with ``initial=0.0`` an empty state reads as 0.0, so a first
    row alerts when its magnitude exceeds the threshold.
    """
    kept = kept_values(df.select(order, key, value_col), value_col)
    prev = with_previous(kept, key, order, value_col, "prev_temperature", initial)
    return prev.where(jumped(threshold, value_col)).select(order, key, "prev_temperature", value_col)


def alert_counts_per_sensor(
    readings: DataFrame, threshold: float = 10.0, freezing_below: float = 32.0
) -> DataFrame:
    """Per sensor: its readings, temperature-jump alerts and freezing alerts."""
    t = F.col("temperature")
    per_sensor = readings.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if((t < F.lit(freezing_below)) & ~F.isnan(t)).alias("freezing_alerts"),
    )
    jumps = jump_alerts(readings, threshold).groupBy("id").agg(F.count(F.lit(1)).alias("jump_alerts"))
    return per_sensor.join(jumps, "id", "left").select(
        "id",
        "readings",
        F.coalesce(F.col("jump_alerts"), F.lit(0)).cast("bigint").alias("jump_alerts"),
        F.col("freezing_alerts").cast("bigint").alias("freezing_alerts"),
    )


RISING_SCHEMA = "arm_seq BIGINT, id STRING, alert_time BIGINT, message STRING"
DEADLINE_SCHEMA = f"{RISING_SCHEMA}, arm_value DOUBLE, open BOOLEAN"


def _rising_fold(message_suffix: str, delay: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur = None  # (id, segment) being folded; a segment never spans partitions
        armed = None  # (seq, id, deadline, value) of the arming row
        out = []
        for pdf in batches:
            columns = (pdf[c].to_numpy() for c in ("id", "segment", "seq", "timestamp", "rise", "closing", "shown"))
            for sensor, segment, seq, ts, rise, closing, value in zip(*columns):
                if (sensor, segment) != cur:
                    if armed is not None:
                        out.append((*armed, True))  # the sensor's last segment ended with the input
                    cur, armed = (sensor, segment), None
                if armed is not None and armed[2] < ts:
                    out.append((*armed, False))
                    armed = None
                if closing:
                    armed = None  # the fall that starts the next segment disarms what is left
                elif rise and armed is None:
                    armed = (int(seq), sensor, int(ts) + delay, value)
            if len(out) >= 4096:
                yield _rising_frame(out, message_suffix)
                out = []
        if armed is not None:
            out.append((*armed, True))
        yield _rising_frame(out, message_suffix)

    return fold


def _rising_frame(fired: list[tuple], suffix: str) -> pd.DataFrame:
    seqs, ids, times, values, still_open = zip(*fired) if fired else [()] * 5
    return pd.DataFrame(
        {
            "arm_seq": pd.Series(seqs, dtype="int64"),
            "id": pd.Series(ids, dtype=object),
            "alert_time": pd.Series(times, dtype="int64"),
            "message": pd.Series([i + suffix for i in ids], dtype=object),
            "arm_value": pd.Series(values, dtype="float64"),
            "open": pd.Series(still_open, dtype="bool"),
        }
    )


# Message of the rising-temperature alert: "<id> temperature keeps rising".
RISING_MESSAGE_SUFFIX = " 温度连续上升"


def rising_deadlines(
    df: DataFrame,
    delay: int = 5,
    key: str = "id",
    order: str = "seq",
    time_col: str = "timestamp",
    value_col: str = "temperature",
) -> DataFrame:
    """Alerts for values that keep rising for ``delay`` seconds of event time.

    Per key in ``order``: a rise arms a deadline ``t + delay`` when none is
    armed; a fall, or a previous value of 0.0, disarms; an equal value changes
    nothing; before each row a deadline strictly earlier than the row's time
    fires.  ``open`` marks deadlines still armed at the end of the input, and
    ``arm_value`` is the value that armed one.

    A fall always clears the state, so each key's rows split into segments
    that start at a fall and can be folded independently.  Each fall is also
    copied to the end of the segment before it, where it closes that segment
    (a deadline due before the fall fires, the rest is disarmed).  Segments
    are hash-partitioned by (key, segment), sorted, and folded by a streaming
    pass over each partition, so a hot key is spread over many tasks and no
    group is ever held in memory whole.
    """
    kept = kept_values(df.select(order, key, time_col, value_col, F.col(value_col).alias("shown")), value_col)
    return deadlines_of(with_previous(kept, key, order, value_col), delay, key, order, time_col, value_col)


def deadlines_of(
    df: DataFrame, delay: int, key: str = "id", order: str = "seq", time_col: str = "timestamp", value_col: str = "temperature"
) -> DataFrame:
    """``rising_deadlines`` of kept rows that know their ``prev_temperature``; ``shown`` is given as the arming value."""
    v, p = F.col(value_col), F.coalesce(F.col("prev_temperature"), F.lit(0.0))
    cancel = (v < p) | (p == F.lit(0.0))
    rise = (v > p) & (p != F.lit(0.0))
    marked = df.withColumn("_cancel", cancel.cast("int")).withColumn("rise", rise)
    seg = running(marked, [key], [order], [Agg("segment", "sum", F.col("_cancel"))], inclusive=True)
    # Every row once in its own segment; every fall after a key's first row
    # once more, as the closing row of the previous segment.
    copies = F.when(
        (F.col("_cancel") == 1) & (F.col("segment") > 1),
        F.array(F.lit(False), F.lit(True)),
    ).otherwise(F.array(F.lit(False)))
    ready = seg.select(order, key, time_col, "rise", "segment", "shown", F.explode(copies).alias("closing")).select(
        order, key, time_col, "rise", "closing", "shown",
        F.when(F.col("closing"), F.col("segment") - 1).otherwise(F.col("segment")).alias("segment"),
    )
    fold = _rising_fold(RISING_MESSAGE_SUFFIX, int(delay))
    parts = ready.repartition(key, "segment").sortWithinPartitions(key, "segment", order)
    return parts.mapInPandas(fold, DEADLINE_SCHEMA)


def rising_alerts(df: DataFrame, delay: int = 5, key: str = "id", order: str = "seq", time_col: str = "timestamp", value_col: str = "temperature") -> DataFrame:
    """``rising_deadlines`` where the end of the input fires what is still armed."""
    return rising_deadlines(df, delay, key, order, time_col, value_col).drop("open", "arm_value")
