"""Aggregates that give several rows per key, also for a key with most of the rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tests.compare import spark_arrow, tables_equal
from tidewater.operators import table_aggregates
from tidewater.operators.table_aggregates import TableAggregate, TopValues, table_aggregate
from tidewater.plans import sensors
from tidewater.sources.tables import read_table


class Span(TableAggregate):
    """A user's own rule: lowest and highest value, named."""

    def accumulate(self, values):
        return values.min(), values.max()

    def merge(self, one, other):
        return min(one[0], other[0]), max(one[1], other[1])

    def emit(self, state):
        yield "low", float(state[0])
        if state[1] > state[0]:
            yield "high", float(state[1])


def test_top_values_equal_the_ranking(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = table_aggregate(read_table(spark, folder, "readings").repartition(7), "id", "temperature", TopValues(2), "rank INT, temp DOUBLE")
    ok, msg = tables_equal(spark_arrow(got), spark_arrow(sensors.top2_temperatures(spark, folder)))
    assert ok, msg


def test_own_rule_on_a_busy_key(spark, monkeypatch):
    monkeypatch.setattr(table_aggregates, "KEYS_HELD", 3)
    values = np.random.default_rng(0).integers(0, 1000, 3000)
    rows = [(None if i % 50 == 1 else 0 if i % 3 == 0 else i % 40, float(v)) for i, v in enumerate(values)]
    rows += [(77, None), (78, float("nan")), (79, 5.0)]
    df = spark.createDataFrame(rows, "sensor long, v double").repartition(5)
    held = {}
    for k, v in rows:
        if v is not None and v == v:
            held.setdefault(k, []).append(v)
    expected = [(k, n, f(v)) for k, v in held.items() for n, f in (("low", min), ("high", max)) if n == "low" or min(v) < max(v)]
    got = table_aggregate(df, "sensor", "v", Span(), "side STRING, v DOUBLE")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert table_aggregate(df.where(F.lit(False)), "sensor", "v", Span(), "side STRING, v DOUBLE").count() == 0
