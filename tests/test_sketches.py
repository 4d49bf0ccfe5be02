"""Error bounds of the distinct-count and heavy-hitter sketches against exact counts."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.operators.sketches import distinct_per_key, heavy_hitters


def test_heavy_hitters_under_pressure(spark):
    # Many distinct items and few counters: the summaries must still find the heavy ones.
    rows = [(i % 5000,) for i in range(40000)] + [(7,)] * 6000 + [(11,)] * 3000
    df = spark.createDataFrame(rows, "item_id long").repartition(4)
    got = {r["item_id"]: r["count_est"] for r in heavy_hitters(df, "item_id", capacity=200, report_share=0.05).collect()}
    assert set(got) == {7, 11}
    assert got[7] <= 6008 and got[7] >= 6008 - 49000 / 201


def test_distinct_estimate_of_many_values(spark):
    df = spark.range(0, 600000).select((F.col("id") % 3).alias("k"), F.col("id").alias("u"))
    got = {r["k"]: r["est"] for r in distinct_per_key(df, "k", "u", out_col="est").collect()}
    for k in range(3):
        assert abs(got[k] - 200000) <= 0.05 * 200000


def test_distinct_mixed_small_and_large_keys(spark):
    # Key 0 has 50 distinct values repeated many times, key 1 has 30000 distinct values.
    small = spark.range(0, 20000).select(F.lit(0).alias("k"), (F.col("id") % 50).alias("u"))
    large = spark.range(0, 30000).select(F.lit(1).alias("k"), F.col("id").alias("u"))
    df = small.unionByName(large).repartition(6)
    got = {r["k"]: r["est"] for r in distinct_per_key(df, "k", "u", out_col="est").collect()}
    assert got[0] == 50.0
    assert abs(got[1] - 30000) <= 0.05 * 30000
