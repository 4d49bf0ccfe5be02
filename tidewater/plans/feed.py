"""Jobs over raw reading messages ``(seq, topic_partition, arrived_at, value)``.

Messages are parsed by the rules in ``functions.parsing``; valid messages
become typed readings, invalid ones go unchanged to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import double_text
from tidewater.functions.parsing import parsed_rows
from tidewater.operators import alerts, routing, windows
from tidewater.sources.tables import read_table


def feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "sensor_feed").select("seq", "value")
    return parsed_rows(raw, valid=True).select("seq", "id", "timestamp", "temperature")


def sensor_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages as typed readings ``(seq, id, timestamp, temperature)``."""
    return feed_readings(spark, data_dir)


def sensor_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that fail the parse rule, exactly as received."""
    raw = read_table(spark, data_dir, "sensor_feed").select("seq", "value")
    return parsed_rows(raw, valid=False).select("seq", "value")


def readings_kafka_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages re-published as ``SensorReading(id,timestamp,temperature)`` text."""
    r = feed_readings(spark, data_dir)
    text = F.concat(
        F.lit("SensorReading("), F.col("id"), F.lit(","), F.col("timestamp").cast("string"), F.lit(","),
        double_text("temperature"), F.lit(")"),
    )
    return r.select("seq", text.alias("value"))


def feed_jump_alerts(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Temperature-jump alerts over the parsed message stream."""
    return alerts.jump_alerts(feed_readings(spark, data_dir), threshold)


def feed_rising_alerts(spark: SparkSession, data_dir: str, delay: int = 5) -> DataFrame:
    """Rising-temperature alerts over the parsed message stream, the process-function job's printed branch."""
    return alerts.rising_alerts(feed_readings(spark, data_dir), delay)


def feed_sliding_min(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 3) -> DataFrame:
    """Sliding-window minimum per sensor over the parsed message stream."""
    return windows.sliding_min(feed_readings(spark, data_dir), "id", "timestamp", "temperature", size, slide)


def feed_freezing_side_output(spark: SparkSession, data_dir: str, threshold: float = 32.0) -> DataFrame:
    """Freezing alerts (the side output) over the parsed message stream."""
    return routing.freezing_alerts(feed_readings(spark, data_dir), threshold)


def feed_tumbling_counts(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Parsed messages per sensor per tumbling window, parsing without trimming."""
    raw = read_table(spark, data_dir, "sensor_feed").select("seq", "value")
    parsed = parsed_rows(raw, valid=True, trimmed=False)
    return windows.tumbling_count(parsed, "id", "timestamp", size, F.lit(1))


def _parse_sql(trim_id_and_time: bool = True) -> str:
    trim = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    f1, f2, f3 = "f[1]", "f[2]", "f[3]"
    id_ = trim.format(x=f1) if trim_id_and_time else f1
    ts = trim.format(x=f2) if trim_id_and_time else f2
    tt = trim.format(x=f3)
    return f"""
WITH s AS (
  SELECT seq, value,
    CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN ['']
         WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM sensor_feed),
t AS (SELECT seq, value, coalesce(len(f) >= 3, false) AS shape,
             CASE WHEN len(f) >= 3 THEN {id_} END AS id,
             CASE WHEN len(f) >= 3 THEN {ts} END AS ts_t,
             CASE WHEN len(f) >= 3 THEN {tt} END AS t_t
      FROM s),
p AS (SELECT seq, value, id,
        CASE WHEN regexp_full_match(ts_t, '[+-]?[0-9]+') THEN TRY_CAST(ts_t AS BIGINT) END AS timestamp,
        CASE WHEN regexp_full_match(t_t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_t AS DOUBLE)
             WHEN regexp_full_match(t_t, '[+-]?NaN') THEN 'NaN'::DOUBLE
             WHEN regexp_full_match(t_t, '[+]?Infinity') THEN 'Infinity'::DOUBLE
             WHEN t_t = '-Infinity' THEN '-Infinity'::DOUBLE END AS temperature,
        shape FROM t),
v AS (SELECT *, coalesce(shape AND timestamp IS NOT NULL AND temperature IS NOT NULL, false) AS valid FROM p)
"""


PARSED_FEED_CTE = _parse_sql(True)

SENSOR_FEED_INGEST_SQL = PARSED_FEED_CTE + "SELECT seq, id, timestamp, temperature FROM v WHERE valid"
SENSOR_FEED_REJECTS_SQL = PARSED_FEED_CTE + "SELECT seq, value FROM v WHERE NOT valid"
FEED_FREEZING_SIDE_OUTPUT_SQL = PARSED_FEED_CTE + """
SELECT seq, id, 'freezing alert for ' || id AS alert FROM v WHERE valid AND temperature < 32.0 AND NOT isnan(temperature)
"""
FEED_JUMP_ALERTS_SQL = PARSED_FEED_CTE + """,
k AS (SELECT seq, id, temperature FROM v WHERE valid AND NOT isnan(temperature)),
p2 AS (SELECT seq, id, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature, temperature FROM k)
SELECT seq, id, prev_temperature, temperature FROM p2
WHERE prev_temperature IS NOT NULL AND NOT isnan(abs(temperature - prev_temperature))
  AND abs(temperature - prev_temperature) > 10.0
"""
FEED_SLIDING_MIN_SQL = PARSED_FEED_CTE + """,
w AS (
  SELECT v.*, s AS ws FROM v,
       unnest(range(CAST(timestamp - ((timestamp % 3) + 3) % 3 - 9 AS BIGINT),
                    CAST(timestamp - ((timestamp % 3) + 3) % 3 + 3 AS BIGINT), 3)) AS t(s)
  WHERE valid AND s > timestamp - 10)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       min(temperature) AS min_temp
FROM w WHERE NOT isnan(temperature) GROUP BY ALL
"""
FEED_TUMBLING_COUNTS_SQL = _parse_sql(False) + """
SELECT id, make_timestamp((timestamp - ((timestamp % 10) + 10) % 10) * 1000000) AS window_start, count(*) AS cnt
FROM v WHERE valid GROUP BY ALL
"""


# Jobs runnable by name.
JOBS = (
    "feed_freezing_side_output",
    "feed_jump_alerts",
    "feed_rising_alerts",
    "feed_sliding_min",
    "feed_tumbling_counts",
    "readings_kafka_relay",
    "sensor_feed_ingest",
    "sensor_feed_rejects",
)
