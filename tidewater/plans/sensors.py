"""Sensor-monitoring jobs over typed readings ``(seq, id, timestamp, temperature)``.

``seq`` is the arrival order and ``timestamp`` the event time in epoch
seconds.  Order-sensitive jobs follow ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.hashing import register_scaled_hash, scaled_string_hash
from tidewater.operators import alerts, ranking, routing, running, table_aggregates, udfs, watermarks, windows
from tidewater.sources.tables import READINGS_SCHEMA, read_table, table_path


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


# --- scans and projections -------------------------------------------------

def readings_table_scan(spark: SparkSession, data_dir: str, view: str = "readings") -> DataFrame:
    """Register the readings under their declared schema as a temporary table and scan it."""
    spark.read.schema(READINGS_SCHEMA).parquet(table_path(data_dir, "readings")).createOrReplaceTempView(view)
    return spark.table(view)


READINGS_TABLE_SCAN_SQL = "SELECT seq, id, timestamp, temperature FROM readings"


def readings_with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the epoch-second time exposed as a UTC timestamp column ``ts``."""
    r = _readings(spark, data_dir)
    return r.select("seq", "id", "temperature", F.timestamp_seconds("timestamp").alias("ts"))


READINGS_WITH_EVENT_TIME_SQL = """
SELECT seq, id, temperature, make_timestamp(timestamp * 1000000) AS ts FROM readings
"""


def filter_sensor_prefix(spark: SparkSession, data_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Readings whose id starts with ``prefix`` (``sensor_1`` also keeps ``sensor_12``)."""
    return routing.filter_prefix(_readings(spark, data_dir), "id", prefix)


FILTER_SENSOR_PREFIX_SQL = """
SELECT seq, id, timestamp, temperature FROM readings WHERE starts_with(id, 'sensor_1')
"""


def sensor_1_selection(spark: SparkSession, data_dir: str, sensor: str = "sensor_1", view: str = "sensor_readings") -> DataFrame:
    """``id`` and ``temperature`` of one sensor, by SQL over a named view.

    ``sensor_selection_expr`` is the same selection written with expressions;
    both return the same rows.
    """
    _readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, id, temperature FROM {view} WHERE id = :sensor", args={"sensor": sensor})


def sensor_selection_expr(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    return routing.filter_equals(_readings(spark, data_dir), "id", sensor).select("seq", "id", "temperature")


SENSOR_1_SELECTION_SQL = "SELECT seq, id, temperature FROM readings WHERE id = 'sensor_1'"


def temperature_split_select(spark: SparkSession, data_dir: str, *tags: str) -> DataFrame:
    """Readings tagged ``high`` (above 30) or ``low``; ``tags`` selects branches (default both)."""
    tagged = routing.tag_by_threshold(_readings(spark, data_dir).select("seq", "id", "temperature"))
    return routing.select_tags(tagged, *(tags or ("high", "low")))


_TAG_SQL = "CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END"

TEMPERATURE_SPLIT_SELECT_SQL = f"SELECT seq, id, temperature, {_TAG_SQL} AS tag FROM readings"


def warning_connect_comap(spark: SparkSession, data_dir: str) -> DataFrame:
    """High branch as warnings with the temperature, low branch as healthy notices."""
    tagged = routing.tag_by_threshold(_readings(spark, data_dir).select("seq", "id", "temperature"))
    return routing.warning_or_healthy(tagged)


WARNING_CONNECT_COMAP_SQL = f"""
SELECT seq, id,
       CASE WHEN {_TAG_SQL} = 'high' THEN temperature END AS temperature,
       CASE WHEN {_TAG_SQL} = 'high' THEN 'high temperature warning' ELSE 'healthy' END AS status
FROM readings
"""


def union_split_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high and low branches merged back, every row kept once.

    Selecting both tags is the union of the two branches in one read.
    """
    return routing.select_tags(routing.tag_by_threshold(_readings(spark, data_dir)), "high", "low")


UNION_SPLIT_STREAMS_SQL = f"SELECT seq, id, timestamp, temperature, {_TAG_SQL} AS tag FROM readings"


def freezing_side_output(spark: SparkSession, data_dir: str, threshold: float = 32.0) -> DataFrame:
    """Side output of the freezing job: an alert per reading strictly below ``threshold``.

    The main output is every reading unchanged; ``freezing_outputs`` returns
    both, and ``sinks.side_output.write_main_and_side`` writes them from one
    pass over the input.
    """
    return freezing_outputs(spark, data_dir, threshold)[1]


def freezing_outputs(spark: SparkSession, data_dir: str, threshold: float = 32.0) -> tuple[DataFrame, DataFrame]:
    r = _readings(spark, data_dir)
    return r, routing.freezing_alerts(r, threshold)


FREEZING_SIDE_OUTPUT_SQL = """
SELECT seq, id, 'freezing alert for ' || id AS alert FROM readings
WHERE temperature < 32.0 AND NOT isnan(temperature)
"""


# --- windows -----------------------------------------------------------------

def tumbling_sensor_counts(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Readings with a temperature per sensor per ``size``-second tumbling window."""
    r = _readings(spark, data_dir)
    return windows.tumbling_count(r, "id", "timestamp", size, F.col("temperature"))


TUMBLING_SENSOR_COUNTS_SQL = """
SELECT id, make_timestamp((timestamp - (timestamp % 10 + 10) % 10) * 1000000) AS window_start,
       count(temperature) AS cnt
FROM readings GROUP BY ALL
"""


def sliding_min_temperature(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 3) -> DataFrame:
    """Least temperature per sensor in ``size``-second windows sliding by ``slide``."""
    return windows.sliding_min(_readings(spark, data_dir), "id", "timestamp", "temperature", size, slide)


def _sliding_min_sql(source: str, keep: str = "TRUE") -> str:
    return f"""
WITH w AS (
  SELECT r.*, s AS ws FROM {source} r,
       unnest(range(CAST(timestamp - ((timestamp % 3) + 3) % 3 - 9 AS BIGINT),
                    CAST(timestamp - ((timestamp % 3) + 3) % 3 + 3 AS BIGINT), 3)) AS t(s)
  WHERE s > timestamp - 10)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       min(temperature) AS min_temp
FROM w WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND ({keep})
GROUP BY ALL
"""


SLIDING_MIN_TEMPERATURE_SQL = _sliding_min_sql("readings")


def sliding_temperature_range(spark: SparkSession, data_dir: str, size: int = 3600, slide: int = 5) -> DataFrame:
    """Lowest and highest temperature per sensor in ``size``-second windows starting every ``slide`` seconds."""
    found = windows.sliding_range(_readings(spark, data_dir), "id", "timestamp", "temperature", size, slide)
    end = windows.to_ts(F.col("window_start") + F.lit(size)).alias("window_end")
    return found.select("id", end, F.col("low").alias("min_temp"), F.col("high").alias("max_temp"))


SLIDING_TEMPERATURE_RANGE_SQL = """
SELECT id, make_timestamp((s * 5 + 3600) * 1000000) AS window_end, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM (SELECT id, temperature, timestamp // 5 - k AS s FROM readings, unnest(range(0, 720)) AS t(k)
      WHERE temperature IS NOT NULL AND NOT isnan(temperature))
GROUP BY id, s
"""


def sensor_window_stats(spark: SparkSession, data_dir: str, size: int = 60) -> DataFrame:
    """Per sensor and one-minute window: readings, valid values, min, max and mean."""
    r = _readings(spark, data_dir)
    t = F.col("temperature")
    valid = F.when(t.isNotNull() & ~F.isnan(t), t)
    return (
        r.groupBy("id", windows.tumbling_start("timestamp", size).alias("_ws"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(valid).alias("cnt"),
            F.min(valid).alias("min_temp"),
            F.max(valid).alias("max_temp"),
            F.avg(valid).alias("avg_temp"),
        )
        .select("id", windows.to_ts(F.col("_ws")).alias("window_start"), "readings", "cnt", "min_temp", "max_temp", "avg_temp")
    )


SENSOR_WINDOW_STATS_SQL = """
WITH v AS (SELECT id, timestamp - ((timestamp % 60) + 60) % 60 AS ws,
                  CASE WHEN NOT isnan(temperature) THEN temperature END AS t FROM readings)
SELECT id, make_timestamp(ws * 1000000) AS window_start, count(*) AS readings, count(t) AS cnt,
       min(t) AS min_temp, max(t) AS max_temp, avg(t) AS avg_temp
FROM v GROUP BY id, ws
"""


# --- alerts --------------------------------------------------------------------

def jump_alerts(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings more than ``threshold`` away from the sensor's previous kept reading."""
    return alerts.jump_alerts(_readings(spark, data_dir), threshold)


_PREV_SQL = """
WITH k AS (SELECT seq, id, temperature FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
p AS (SELECT seq, id, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature, temperature FROM k)
"""

JUMP_ALERTS_SQL = _PREV_SQL + """
SELECT seq, id, prev_temperature, temperature FROM p
WHERE prev_temperature IS NOT NULL AND abs(temperature - prev_temperature) > 10.0
"""


def jump_alerts_zero_baseline(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """As ``jump_alerts``, but an empty state reads as 0.0, so a first reading can alert."""
    return alerts.jump_alerts(_readings(spark, data_dir), threshold, initial=0.0)


JUMP_ALERTS_ZERO_BASELINE_SQL = _PREV_SQL + """
SELECT seq, id, coalesce(prev_temperature, 0.0) AS prev_temperature, temperature FROM p
WHERE abs(temperature - coalesce(prev_temperature, 0.0)) > 10.0
"""


def rising_temperature_alerts(spark: SparkSession, data_dir: str, delay: int = 5) -> DataFrame:
    """Alerts for temperatures that keep rising for ``delay`` seconds of event time."""
    return alerts.rising_alerts(_readings(spark, data_dir), delay)


def alerts_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, temperature-jump alerts and freezing alerts."""
    return alerts.alert_counts_per_sensor(_readings(spark, data_dir))


ALERTS_PER_SENSOR_SQL = _PREV_SQL + """,
j AS (SELECT id, count(*) AS n FROM p
      WHERE prev_temperature IS NOT NULL AND abs(temperature - prev_temperature) > 10.0 GROUP BY id)
SELECT r.id, count(*) AS readings, coalesce(any_value(j.n), 0) AS jump_alerts,
       count(*) FILTER (WHERE r.temperature < 32.0 AND NOT isnan(r.temperature)) AS freezing_alerts
FROM readings r LEFT JOIN j ON r.id = j.id GROUP BY r.id
"""


# --- running aggregates ------------------------------------------------------------

def running_sum_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running temperature sum per sensor, with the sensor's first timestamp."""
    return running.running_sum(_readings(spark, data_dir))


RUNNING_SUM_TEMPERATURE_SQL = """
SELECT seq, id,
       first_value(timestamp) OVER (PARTITION BY id ORDER BY seq) AS first_timestamp,
       sum(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_sum
FROM readings WHERE temperature IS NOT NULL
"""


def running_reduce_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed reduce of the transform job: first timestamp + n - 1, own temperature + 10."""
    return running.running_reduce(_readings(spark, data_dir))


RUNNING_REDUCE_READINGS_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
                  first_value(timestamp) OVER (PARTITION BY id ORDER BY seq) AS ft FROM readings)
SELECT seq, id,
       CASE WHEN n = 1 THEN timestamp ELSE ft + n - 1 END AS timestamp,
       CASE WHEN n = 1 THEN temperature ELSE temperature + 10 END AS temperature
FROM n
"""


def average_temperature_per_sensor(spark: SparkSession, data_dir: str, view: str = "sensor_readings") -> DataFrame:
    """Mean non-null temperature per sensor by a user-defined aggregate registered for SQL."""
    _readings(spark, data_dir).createOrReplaceTempView(view)
    fn, count_fn = udfs.register_mean(spark)
    return spark.sql(udfs.mean_by_key_sql(view, "id", "temperature", "seq", fn, count_fn))


AVERAGE_TEMPERATURE_PER_SENSOR_SQL = """
SELECT id, avg(temperature) AS avg_temp FROM readings WHERE temperature IS NOT NULL GROUP BY id
"""


def average_temperature_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract / add changelog of each sensor's running mean temperature."""
    return running.average_changelog(_readings(spark, data_dir))


AVERAGE_TEMPERATURE_CHANGELOG_SQL = """
WITH k AS (SELECT seq, id, temperature FROM readings WHERE temperature IS NOT NULL),
a AS (SELECT seq, id,
             avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur,
             row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM k),
b AS (SELECT *, lag(cur) OVER (PARTITION BY id ORDER BY seq) AS old FROM a)
SELECT seq, true AS is_add, id, cur AS avg_temp FROM b
WHERE n = 1 OR NOT (old = cur OR (isnan(old) AND isnan(cur)))
UNION ALL
SELECT seq, false AS is_add, id, old AS avg_temp FROM b
WHERE n > 1 AND NOT (old = cur OR (isnan(old) AND isnan(cur)))
"""


# --- ranking ---------------------------------------------------------------------------

def top2_temperatures(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The ``k`` highest temperatures of each sensor with ranks; equal values take separate ranks."""
    return ranking.top_k_per_key(_readings(spark, data_dir), "id", "temperature", k)


TOP2_TEMPERATURES_SQL = """
SELECT id, CAST(rank AS INTEGER) AS rank, temp FROM (
  SELECT id, temperature AS temp, row_number() OVER (PARTITION BY id ORDER BY temperature DESC) AS rank
  FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)) WHERE rank <= 2
"""


def sensor_temperature_quantiles(spark: SparkSession, data_dir: str, percents: tuple[int, ...] = (1, 5, 25, 50, 75, 95, 99)) -> DataFrame:
    """Each sensor's usual temperature range, by a table aggregate, with one sensor that holds a third of the readings."""
    readings = read_table(spark, data_dir, "skewed_readings")
    return table_aggregates.table_aggregate(readings, "id", "temperature", table_aggregates.Quantiles(percents), "percent INT, temp DOUBLE")


SENSOR_TEMPERATURE_QUANTILES_SQL = """
WITH r AS (SELECT id, temperature, count(*) OVER (PARTITION BY id) AS n,
                  count(*) OVER (PARTITION BY id ORDER BY temperature RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
           FROM skewed_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT id, percent, min(temperature) AS temp FROM r, unnest([1, 5, 25, 50, 75, 95, 99]) AS t(percent)
WHERE upto * 100 >= percent * n GROUP BY id, percent
"""


def top2_temperatures_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's two highest temperatures as an updating result: old ranks retracted, new ones added."""
    return running.top2_changelog(_readings(spark, data_dir))


TOP2_TEMPERATURES_CHANGELOG_SQL = """
WITH k AS (SELECT seq, id, temperature AS t FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
m AS (SELECT *, max(t) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a FROM k),
p AS (SELECT *, CASE WHEN a IS NOT NULL THEN least(t, a) END AS low FROM m),
b AS (SELECT *, max(low) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b FROM p),
c AS (SELECT * FROM b WHERE b IS NULL OR t > b)
SELECT seq, false AS is_add, id, 1 AS rank, a AS temp FROM c WHERE a IS NOT NULL
UNION ALL SELECT seq, false, id, 2, b FROM c WHERE b IS NOT NULL
UNION ALL SELECT seq, true, id, 1, greatest(t, coalesce(a, t)) FROM c
UNION ALL SELECT seq, true, id, 2, greatest(low, coalesce(b, low)) FROM c WHERE a IS NOT NULL
"""


def top2_temperatures_padded(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Top-2 temperatures per sensor, always two rows: a missing second value is the lowest double."""
    return ranking.pad_ranks(top2_temperatures(spark, data_dir, k), "id", k)


TOP2_TEMPERATURES_PADDED_SQL = TOP2_TEMPERATURES_SQL + """
UNION ALL
SELECT id, 2 AS rank, -1.7976931348623157e308 AS temp FROM readings
WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY id HAVING count(*) = 1
"""


# --- de-duplication and latest values ---------------------------------------------------

def readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop replayed readings: the first arrival of each identical (id, timestamp, temperature)."""
    return running.first_occurrences(_readings(spark, data_dir), ["id", "timestamp", "temperature"])


READINGS_DEDUP_SQL = """
SELECT min(seq) AS seq, id, timestamp, temperature FROM readings GROUP BY id, timestamp, temperature
"""


def latest_reading_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arrived reading with a temperature for each sensor."""
    r = _readings(spark, data_dir).where(F.col("temperature").isNotNull())
    latest = [F.max_by(c, "seq").alias(c) for c in ("timestamp", "temperature")]
    return r.groupBy("id").agg(F.max("seq").alias("seq"), *latest)


LATEST_READING_PER_SENSOR_SQL = """
SELECT id, max(seq) AS seq, arg_max(timestamp, seq) AS timestamp, arg_max(temperature, seq) AS temperature
FROM readings WHERE temperature IS NOT NULL GROUP BY id
"""


# --- user-defined functions ----------------------------------------------------------------

def sensor_id_hash(spark: SparkSession, data_dir: str, factor: float = 1.23, view: str = "sensor_readings") -> DataFrame:
    """Each reading with the scaled string hash of its id, through the registered SQL function.

    The hash depends on the id alone and ids repeat heavily, so the function
    runs once per distinct id and the result joins back to the readings (a
    small per-id table, which adaptive execution broadcasts).
    ``sensor_id_hash_expr`` computes the same rows per row with the
    expression form.
    """
    _readings(spark, data_dir).createOrReplaceTempView(view)
    fn = register_scaled_hash(spark, "scaled_hash")
    return spark.sql(
        f"""
        WITH ids AS (SELECT DISTINCT id FROM {view}),
             hashed AS (SELECT id AS hashed_id, {fn}(id, :factor) AS hash_code FROM ids)
        SELECT r.seq, r.id, timestamp_seconds(r.timestamp) AS ts, h.hash_code
        FROM {view} r JOIN hashed h ON r.id <=> h.hashed_id
        """,
        args={"factor": float(factor)},
    )


def sensor_id_hash_expr(spark: SparkSession, data_dir: str, factor: float = 1.23) -> DataFrame:
    r = _readings(spark, data_dir)
    return r.select("seq", "id", F.timestamp_seconds("timestamp").alias("ts"), scaled_string_hash("id", factor).alias("hash_code"))


def sensor_id_split(spark: SparkSession, data_dir: str, view: str = "sensor_readings") -> DataFrame:
    """Each reading laterally joined with the parts of its id split on ``_`` and their lengths.

    Runs the registered SQL table function; ``sensor_id_split_expr`` is the
    expression form.
    """
    _readings(spark, data_dir).createOrReplaceTempView(view)
    fn = udfs.register_id_parts(spark, "id_parts")
    return spark.sql(
        f"SELECT r.seq, r.id, timestamp_seconds(r.timestamp) AS ts, p.pos, p.word, p.length "
        f"FROM {view} r, LATERAL {fn}(r.id) p"
    )


def sensor_id_split_expr(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _readings(spark, data_dir).select("seq", "id", F.timestamp_seconds("timestamp").alias("ts"))
    return udfs.lateral_id_parts(r, "id")


SENSOR_ID_SPLIT_SQL = """
WITH s AS (SELECT seq, id, timestamp,
  CASE WHEN id = '' THEN [''] WHEN regexp_replace(id, '_+$', '') = '' THEN []::VARCHAR[]
       ELSE string_split(regexp_replace(id, '_+$', ''), '_') END AS parts FROM readings),
e AS (SELECT seq, id, timestamp, parts, generate_subscripts(parts, 1) AS i FROM s)
SELECT seq, id, make_timestamp(timestamp * 1000000) AS ts, CAST(i - 1 AS INTEGER) AS pos,
       parts[i] AS word, CAST(length(parts[i]) AS INTEGER) AS length
FROM e
"""


def map_with_setup(spark: SparkSession, data_dir: str, label: str = "sensor reading") -> DataFrame:
    """Each reading mapped to a constant label prepared once per task by a set-up hook."""
    return udfs.map_with_setup(_readings(spark, data_dir), lambda: str(label))


MAP_WITH_SETUP_SQL = "SELECT seq, 'sensor reading' AS label FROM readings"


# --- watermarks replayed in arrival order ------------------------------------------------------

def tumbling_counts_late_drop(spark: SparkSession, data_dir: str, size: int = 10, delay: float = 1.0) -> DataFrame:
    """Tumbling counts with a bounded-disorder watermark: rows for closed windows are dropped."""
    return watermarks.tumbling_counts_dropping_late(_readings(spark, data_dir), size, delay)


def tumbling_counts_ascending_watermark(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Tumbling counts with an ascending-time watermark: any out-of-order row for a closed window is lost."""
    return watermarks.tumbling_counts_dropping_late(_readings(spark, data_dir), size, 0.001)


def late_readings_dropped(spark: SparkSession, data_dir: str, size: int = 10, delay: float = 1.0) -> DataFrame:
    """The readings a tumbling window with a bounded-disorder watermark drops as late."""
    return watermarks.late_rows(_readings(spark, data_dir), size, delay)


def watermark_delay_loss(spark: SparkSession, data_dir: str, longest: int = 300) -> DataFrame:
    """Readings and whole 10-second windows lost at each watermark delay, to choose the delay."""
    return watermarks.loss_per_delay(_readings(spark, data_dir), 10, longest)


def skewed_jump_alerts(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Temperature-jump alerts over readings of which one sensor holds a third."""
    return alerts.jump_alerts(read_table(spark, data_dir, "skewed_readings"), threshold)


SKEWED_JUMP_ALERTS_SQL = """
WITH k AS (SELECT seq, id, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature
           FROM skewed_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT seq, id, prev_temperature, temperature FROM k
WHERE abs(temperature - prev_temperature) > 10.0 AND NOT isnan(temperature - prev_temperature)
"""


def sliding_min_late_drop(spark: SparkSession, data_dir: str, delay: float = 1.0) -> DataFrame:
    """Sliding 10 s / 3 s minimum with a 1-second watermark that drops late rows."""
    return watermarks.sliding_min_dropping_late(_readings(spark, data_dir), 10, 3, delay)


def sliding_min_periodic_watermark(spark: SparkSession, data_dir: str, delay: float = 3.0) -> DataFrame:
    """Sliding 10 s / 3 s minimum under a watermark of highest event time minus ``delay``."""
    return watermarks.sliding_min_dropping_late(_readings(spark, data_dir), 10, 3, delay)


def sliding_min_punctuated_watermark(spark: SparkSession, data_dir: str, marker_id: str = "sensor_1", delay: float = 1.0) -> DataFrame:
    """Sliding 10 s / 3 s minimum where only ``marker_id`` readings move the watermark."""
    return watermarks.sliding_min_dropping_late(
        _readings(spark, data_dir), 10, 3, delay, marker=F.col("id") == F.lit(marker_id)
    )


def _max_seen_sql(value: str = "timestamp") -> str:
    return f"""
WITH m AS (SELECT *, max({value}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ms
           FROM readings)
"""


def _tumbling_late_sql(delay_ms: int) -> str:
    return _max_seen_sql() + f""",
t AS (SELECT *, timestamp - ((timestamp % 10) + 10) % 10 AS ws FROM m),
k AS (SELECT *, ms IS NULL OR (ws + 10) * 1000 - 1 > ms * 1000 - {delay_ms} AS kept FROM t)
"""


WATERMARK_DELAY_LOSS_SQL = _max_seen_sql() + """,
s AS (SELECT id, timestamp - ((timestamp % 10) + 10) % 10 AS ws, ms FROM m),
d AS (SELECT CAST(range AS INTEGER) AS delay_s FROM range(301)),
w AS (SELECT id, ws, count(*) AS n, min(coalesce(ms - ws - 10, -1)) AS late FROM s GROUP BY id, ws)
SELECT delay_s, (SELECT count(*) FROM s WHERE ms - ws - 10 >= delay_s) AS lost_readings,
       (SELECT count(*) FROM w WHERE late >= delay_s) AS lost_windows
FROM d
"""

TUMBLING_COUNTS_LATE_DROP_SQL = _tumbling_late_sql(1000) + """
SELECT id, make_timestamp(ws * 1000000) AS window_start, count(temperature) AS cnt FROM k WHERE kept GROUP BY id, ws
"""

TUMBLING_COUNTS_ASCENDING_WATERMARK_SQL = _tumbling_late_sql(1) + """
SELECT id, make_timestamp(ws * 1000000) AS window_start, count(temperature) AS cnt FROM k WHERE kept GROUP BY id, ws
"""

LATE_READINGS_DROPPED_SQL = _tumbling_late_sql(1000) + """
SELECT seq, id, timestamp, make_timestamp(ws * 1000000) AS window_start FROM k WHERE NOT kept
"""


def _sliding_late_sql(delay_ms: int, marker: str | None = None) -> str:
    value = "timestamp" if marker is None else f"CASE WHEN id = '{marker}' THEN timestamp END"
    return _max_seen_sql(value) + _sliding_min_sql("m", f"ms IS NULL OR (ws + 10) * 1000 - 1 > ms * 1000 - {delay_ms}").replace(
        "\nWITH w AS", ",\nw AS", 1
    )


SLIDING_MIN_LATE_DROP_SQL = _sliding_late_sql(1000)
SLIDING_MIN_PERIODIC_WATERMARK_SQL = _sliding_late_sql(3000)
SLIDING_MIN_PUNCTUATED_WATERMARK_SQL = _sliding_late_sql(1000, "sensor_1")


# Jobs runnable by name.
JOBS = (
    "alerts_per_sensor",
    "average_temperature_changelog",
    "average_temperature_per_sensor",
    "filter_sensor_prefix",
    "freezing_side_output",
    "jump_alerts",
    "jump_alerts_zero_baseline",
    "late_readings_dropped",
    "latest_reading_per_sensor",
    "map_with_setup",
    "readings_dedup",
    "readings_table_scan",
    "readings_with_event_time",
    "rising_temperature_alerts",
    "running_reduce_readings",
    "running_sum_temperature",
    "sensor_1_selection",
    "sensor_id_hash",
    "sensor_id_split",
    "sensor_window_stats",
    "sensor_temperature_quantiles",
    "skewed_jump_alerts",
    "sliding_min_late_drop",
    "sliding_min_periodic_watermark",
    "sliding_min_punctuated_watermark",
    "sliding_min_temperature",
    "sliding_temperature_range",
    "temperature_split_select",
    "top2_temperatures",
    "top2_temperatures_changelog",
    "top2_temperatures_padded",
    "tumbling_counts_ascending_watermark",
    "tumbling_counts_late_drop",
    "tumbling_sensor_counts",
    "union_split_streams",
    "warning_connect_comap",
    "watermark_delay_loss",
)
