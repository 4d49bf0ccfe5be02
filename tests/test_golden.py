"""The jobs on tiny sample inputs, with results worked out by hand."""

from __future__ import annotations

import json

import pytest

from tests import fixtures
from tidewater.operators.ranking import LOWEST_DOUBLE
from tidewater.plans import clicks, sensors, text


@pytest.fixture
def sensor_dir(tables):
    return tables(readings=fixtures.readings())


def _seqs(df):
    return sorted(r["seq"] for r in df.collect())


def test_selection_and_prefix(spark, sensor_dir):
    assert _seqs(sensors.sensor_1_selection(spark, sensor_dir)) == [2, 5]
    assert _seqs(sensors.sensor_selection_expr(spark, sensor_dir)) == [2, 5]
    assert _seqs(sensors.filter_sensor_prefix(spark, sensor_dir)) == [2, 3, 5]


def test_split_select_and_connect(spark, sensor_dir):
    assert _seqs(sensors.temperature_split_select(spark, sensor_dir, "high")) == [1, 3, 4, 6]
    assert _seqs(sensors.temperature_split_select(spark, sensor_dir, "low")) == [2, 5, 7]
    rows = {r["seq"]: r for r in sensors.warning_connect_comap(spark, sensor_dir).collect()}
    assert rows[1]["status"] == "high temperature warning" and rows[1]["temperature"] == 41.25
    assert rows[2]["status"] == "healthy" and rows[2]["temperature"] is None
    assert sensors.union_split_streams(spark, sensor_dir).count() == 7


def test_freezing_side_output(spark, sensor_dir):
    main, side = sensors.freezing_outputs(spark, sensor_dir)
    assert main.count() == 7
    assert sorted(r["alert"] for r in side.collect()) == [
        "freezing alert for attic_3", "freezing alert for sensor_1", "freezing alert for sensor_1",
    ]


def test_running_sum_and_reduce(spark, sensor_dir):
    sums = {r["seq"]: r["temp_sum"] for r in sensors.running_sum_temperature(spark, sensor_dir).collect()}
    assert (sums[1], sums[4], sums[6]) == (41.25, 81.25, 125.75)
    red = {r["seq"]: (r["timestamp"], r["temperature"]) for r in sensors.running_reduce_readings(spark, sensor_dir).collect()}
    assert red[4] == (1700000004, 50.0)
    assert red[6] == (1700000005, 54.5)
    assert red[3] == (1700000006, 33.0)


def test_average_and_changelog(spark, sensor_dir):
    avg = {r["id"]: r["avg_temp"] for r in sensors.average_temperature_per_sensor(spark, sensor_dir).collect()}
    assert avg["boiler_2"] == pytest.approx(125.75 / 3)
    log = sensors.average_temperature_changelog(spark, sensor_dir).collect()
    assert sum(r["is_add"] for r in log) == 7
    assert sum(not r["is_add"] for r in log) == 3


def test_top2(spark, sensor_dir):
    top = sensors.top2_temperatures(spark, sensor_dir).collect()
    assert len(top) == 6
    s1 = sorted((r["rank"], r["temp"]) for r in top if r["id"] == "boiler_2")
    assert s1 == [(1, 44.5), (2, 41.25)]
    padded = sensors.top2_temperatures_padded(spark, sensor_dir).collect()
    assert len(padded) == 8
    assert sorted(r["id"] for r in padded if r["temp"] == LOWEST_DOUBLE) == ["attic_3", "sensor_15"]


def test_windows(spark, sensor_dir):
    counts = {(r["id"], str(r["window_start"])): r["cnt"] for r in sensors.tumbling_sensor_counts(spark, sensor_dir).collect()}
    assert counts[("boiler_2", "2023-11-14 22:13:20")] == 1
    assert counts[("boiler_2", "2023-11-14 22:13:30")] == 2
    mins = sensors.sliding_min_temperature(spark, sensor_dir).collect()
    assert len(mins) == 19
    assert sum(1 for r in mins if r["id"] == "boiler_2") == 7


def test_alerts(spark, tables, sensor_dir):
    assert sensors.jump_alerts(spark, sensor_dir).count() == 0
    assert _seqs(sensors.jump_alerts_zero_baseline(spark, sensor_dir)) == [1, 2, 3, 7]
    rising = sensors.rising_temperature_alerts(spark, sensor_dir).collect()
    assert sorted((r["id"], r["alert_time"]) for r in rising) == [("boiler_2", 1700000018), ("sensor_1", 1700000017)]
    bdir = tables(readings=fixtures.readings(fixtures.BOUNDARY_ROWS))
    jumps = sorted((r["prev_temperature"], r["temperature"]) for r in sensors.jump_alerts(spark, bdir).collect())
    assert jumps == [(0.0, 30.0), (31.0, 0.0)]
    zero = sorted((r["prev_temperature"], r["temperature"]) for r in sensors.jump_alerts_zero_baseline(spark, bdir).collect())
    assert zero == [(0.0, 20.0), (0.0, 30.0), (31.0, 0.0)]
    fires = sorted(r["alert_time"] for r in sensors.rising_temperature_alerts(spark, bdir).collect())
    assert fires == [106, 116]
    assert _seqs(sensors.temperature_split_select(spark, bdir, "low")) == [1, 2, 3, 5, 6]
    assert 7 not in _seqs(sensors.freezing_side_output(spark, bdir))


def test_udfs(spark, sensor_dir):
    hashes = {r["id"]: r["hash_code"] for r in sensors.sensor_id_hash(spark, sensor_dir).collect()}
    assert len(hashes) == 4 and hashes["sensor_1"] == 1552401513
    parts = sensors.sensor_id_split(spark, sensor_dir).collect()
    assert len(parts) == 14
    assert sorted((r["word"], r["length"]) for r in parts if r["seq"] == 4) == [("2", 1), ("boiler", 6)]
    expr = sensors.sensor_id_split_expr(spark, sensor_dir)
    assert sorted(map(tuple, expr.collect())) == sorted(map(tuple, parts))
    labels = sensors.map_with_setup(spark, sensor_dir, "made-up label").collect()
    assert {r["label"] for r in labels} == {"made-up label"} and len(labels) == 7


def test_word_counts(spark, tables):
    d = tables(text_lines=fixtures.text_lines())
    counts = {r["word"]: r["cnt"] for r in text.batch_word_count(spark, d).collect()}
    assert len(counts) == 11 and counts["the"] == 3 and counts["rope"] == 2 and counts[""] == 1
    running = text.streaming_word_count(spark, d).orderBy("line_id", "pos").collect()
    assert len(running) == 15 and all(r["word"] != "" for r in running)
    assert [r["cnt"] for r in running if r["word"] == "the"] == [1, 2, 3]
    top = text.word_count_top_n(spark, d).collect()
    assert [(r["rank"], r["word"]) for r in top[:2]] == [(1, "the"), (2, "on")]


def test_click_rates(spark, tables):
    d = tables(user_actions=fixtures.user_actions())
    rates = {r["seq"]: r["rate"] for r in clicks.running_click_rate(spark, d).collect()}
    assert rates == {1: 0.0, 2: 1.0, 3: 0.5, 4: 0.0, 5: pytest.approx(1 / 3), 6: 0.0, 7: 0.5, 8: pytest.approx(2 / 3)}
    distinct = {r["seq"]: r["rate"] for r in clicks.distinct_click_rate(spark, d).collect()}
    assert 5 not in distinct and distinct[7] == 0.5 and distinct[8] == 1.0


def test_late_data_drop(spark, tables):
    # Event times arrive as 101, 115, 102, 103, 111 in one sensor.
    rows = [(1, "s", 101, 1.0), (2, "s", 115, 1.0), (3, "s", 102, 1.0), (4, "s", 103, 1.0), (5, "s", 111, 1.0)]
    d = tables(readings=fixtures.readings(rows))
    counts = {str(r["window_start"])[-8:]: r["cnt"] for r in sensors.tumbling_counts_late_drop(spark, d).collect()}
    assert counts == {"00:01:40": 1, "00:01:50": 2}
    assert _seqs(sensors.late_readings_dropped(spark, d)) == [3, 4]


def test_feed_rising_alerts_match_model(spark, data_root):
    import os

    from tests.compare import duck_arrow, pandas_to_arrow, spark_arrow, tables_equal
    from tests.models import rising_alerts_model
    from tidewater.plans import feed
    from tidewater.plans.feed import SENSOR_FEED_INGEST_SQL

    d = os.path.join(data_root, "odd")
    parsed = duck_arrow(SENSOR_FEED_INGEST_SQL, d).to_pandas()
    ok, msg = tables_equal(spark_arrow(feed.feed_rising_alerts(spark, d)), pandas_to_arrow(rising_alerts_model(parsed, 5)))
    assert ok, msg


def test_validation_partitions_actions(spark, data_root):
    import os

    d = os.path.join(data_root, "odd")
    total = spark.read.parquet(f"{d}/user_actions.parquet").count()
    assert clicks.user_action_validation(spark, d).count() + clicks.user_action_rejects(spark, d).count() == total


def test_dedup_keeps_first_row_unchanged(spark, tmp_path):
    import math

    from tidewater.sources.tables import READINGS_SCHEMA

    rows = [(1, "s", 5, -0.0), (2, "s", 5, 0.0), (3, "s", 5, float("nan")), (4, "s", 5, float("nan")), (5, "s", 6, None), (6, "s", 6, None)]
    d = str(tmp_path)
    spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.parquet(f"{d}/readings.parquet")
    got = {r["seq"]: r["temperature"] for r in sensors.readings_dedup(spark, d).collect()}
    assert sorted(got) == [1, 3, 5]
    assert math.copysign(1.0, got[1]) < 0
    assert math.isnan(got[3]) and got[5] is None


def test_mean_udaf_non_finite(spark, tmp_path):
    import math

    from tidewater.sources.tables import READINGS_SCHEMA

    inf = float("inf")
    rows = [(1, "a", 1, inf), (2, "a", 2, -inf), (3, "b", 1, 1.0), (4, "b", 2, float("nan")), (5, "c", 1, 2.0), (6, "c", 2, None), (7, "d", 1, inf)]
    d = str(tmp_path)
    spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.parquet(f"{d}/readings.parquet")
    got = {r["id"]: r["avg_temp"] for r in sensors.average_temperature_per_sensor(spark, d).collect()}
    assert math.isnan(got["a"]) and math.isnan(got["b"]) and got["c"] == 2.0 and got["d"] == inf
