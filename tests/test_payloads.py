"""Text payloads (topic relay, hash values, search documents) over whole tables."""

from __future__ import annotations

import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import duck_arrow
from tests.models import jvm_double_text
from tidewater.plans import feed
from tidewater.plans.feed import SENSOR_FEED_INGEST_SQL


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_relay_text(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    parsed = duck_arrow(SENSOR_FEED_INGEST_SQL, d).to_pandas()
    expected = {
        s: f"SensorReading({i},{t},{jvm_double_text(v)})"
        for s, i, t, v in parsed[["seq", "id", "timestamp", "temperature"]].itertuples(index=False, name=None)
    }
    got = {r["seq"]: r["value"] for r in feed.readings_kafka_relay(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sensor_id_hash_matches_model(spark, data_root, sf):
    from tests.models import scaled_hash_model
    from tidewater.plans import sensors

    d = os.path.join(data_root, sf)
    rows = sensors.sensor_id_hash(spark, d).select("id", "hash_code").distinct().collect()
    assert rows and all(r["hash_code"] == scaled_hash_model(r["id"]) for r in rows)
