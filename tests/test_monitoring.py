"""The monitoring job equals a model that takes the messages one by one, wherever it is stopped."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.models import monitoring_model
from tidewater.plans import feed
from tidewater.sources.tables import read_table
from tidewater.streaming import monitoring


class Stopped(Exception):
    pass


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("landing", "out", "ckpt")]


def _messages(spark, texts: list[str | None], begin: int = 0):
    """Messages made up for the test, one a second."""
    rows = [(begin + i, 0, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "seq long, topic_partition int, value string").select(
        "seq", "topic_partition", F.timestamp_seconds("seq").alias("arrived_at"), "value"
    )


@pytest.mark.parametrize("writes_done", range(5))
def test_stopped_after_any_write(spark, data_root, folders, monkeypatch, writes_done):
    landing, output, checkpoint = folders
    data = os.path.join(data_root, "odd")
    raw = read_table(spark, data, "sensor_feed").where("seq % 4 = 0 OR value LIKE '%sensor_1,%'")
    middle = raw.approxQuantile("seq", [0.4], 0.01)[0]
    for part in (raw.where(F.col("seq") < middle), raw.where(F.col("seq") >= middle)):
        part.write.mode("append").parquet(landing)
        real, done = monitoring.write_batch, []

        def stopping(*args):
            if len(done) == writes_done:
                raise Stopped
            done.append(args[1])
            return real(*args)

        monkeypatch.setattr(monitoring, "write_batch", stopping)
        try:
            monitoring.run_monitoring(spark, landing, output, checkpoint)
        except Exception as stop:
            assert "Stopped" in str(stop)
        monkeypatch.setattr(monitoring, "write_batch", real)
        monitoring.run_monitoring(spark, landing, output, checkpoint)
    expected = feed.feed_readings(spark, data).join(raw.select("seq"), "seq").toPandas()
    log = monitoring.read_alert_log(spark, output).select("seq", "kind", "id", "temperature")
    assert sorted(map(tuple, log.collect())) == monitoring_model(expected)
    assert {r["kind"] for r in log.collect()} == {"freezing", "jump", "rising"}
    written = [spark.read.parquet(f"{output}/{name}").count() for name in ("readings", "quarantine")]
    assert written == [len(expected), raw.count() - len(expected)]


def test_messages_are_parsed_once(spark, folders, monkeypatch):
    """All tables of a batch come from the same parsed messages, and invalid ones stay as they came."""
    landing, output, checkpoint = folders
    # Damaged, repeated and missing messages made up for the test.
    raw = _messages(spark, ["a,1,40", "a,1,40", None, "", "a,2,NaN", "b,x,1", "b,x,1", ",3,20"]).withColumn("arrived_at", F.expr("nullif(arrived_at, timestamp_seconds(5))"))
    raw.write.parquet(landing)
    real, plans = monitoring.write_batch, {}

    def noting(rows, folder, batch_id):
        plans[os.path.basename(folder)] = rows._jdf.queryExecution().optimizedPlan().toString()
        return real(rows, folder, batch_id)

    monkeypatch.setattr(monitoring, "write_batch", noting)
    monitoring.run_monitoring(spark, landing, output, checkpoint)
    assert {name for name, plan in plans.items() if "InMemoryRelation" in plan} >= {"readings", "quarantine", "alerts"}
    quarantine = spark.read.parquet(f"{output}/quarantine").select(raw.columns)
    assert sorted(quarantine.collect()) == sorted(raw.where("seq IN (2, 3, 5, 6)").collect())
    readings = spark.read.parquet(f"{output}/readings").select("seq", "id", "timestamp", F.col("temperature").cast("string"))
    assert sorted(map(tuple, readings.collect())) == [(0, "a", 1, "40.0"), (1, "a", 1, "40.0"), (4, "a", 2, "NaN"), (7, "", 3, "20.0")]


def test_a_fall_in_the_last_batch_disarms(spark, folders):
    landing, output, checkpoint = folders
    for begin, texts in ((0, ["a,1,40", "a,2,41", None]), (3, ["a,3,40.5"])):
        _messages(spark, texts, begin).write.mode("append").parquet(landing)
        monitoring.run_monitoring(spark, landing, output, checkpoint)
        log = [(r["seq"], r["kind"]) for r in monitoring.read_alert_log(spark, output).collect()]
        assert log == ([] if begin else [(1, "rising")])
        assert monitoring.read_alert_log(spark, output, ended=False).count() == 0
