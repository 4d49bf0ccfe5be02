"""Each abandoned cart is reported once, as soon as the promised order allows."""

from __future__ import annotations

import os
import random

import pytest

from tidewater.operators.followups import without_followup
from tidewater.sources.tables import USER_BEHAVIOR_SCHEMA
from tidewater.streaming import carts


def abandoned(rows, wait):
    bought = {(u, i, t) for u, i, _, b, t in rows if b == "buy"}
    return sorted({(u, i, t) for u, i, _, b, t in rows if b == "cart" and not any((u, i, t + d) in bought for d in range(wait + 1))})


@pytest.mark.parametrize("wait", [0, 1, 7, 60])
def test_followups_equal_brute_force(spark, wait):
    rng = random.Random(wait)
    rows = [(rng.randrange(3), rng.randrange(3), 1, rng.choice(["cart", "buy", "pv"]), rng.randrange(-200, 200)) for _ in range(400)]
    log = spark.createDataFrame(rows, USER_BEHAVIOR_SCHEMA)
    got = without_followup(log.where("behavior = 'cart'"), log.where("behavior = 'buy'"), ["user_id", "item_id"], "timestamp", wait)
    assert sorted(map(tuple, got.collect())) == abandoned(rows, wait)


@pytest.mark.parametrize("disorder", [None, 30])
def test_each_cart_once(spark, tmp_path, disorder):
    rng = random.Random(5)
    times = sorted(range(0, 900, 2), key=lambda t: t + rng.randrange(30))  # at most 30 s behind
    if disorder is None:
        rng.shuffle(times)
    rows = [(rng.randrange(4), rng.randrange(4), 1, rng.choice(["pv", "cart", "cart", "buy"]), t) for t in times]
    rows += rows[-3:]
    landing, output, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "ckpt"))
    reported = []
    for part in (rows[:1], rows[1:200], rows[200:210], rows[210:]):
        spark.createDataFrame(part, USER_BEHAVIOR_SCHEMA).write.mode("append").parquet(landing)
        carts.run_abandoned_carts(spark, landing, output, checkpoint, 20, disorder)
        reported.append(spark.read.schema(carts.CART_SCHEMA).parquet(output).count() if os.path.exists(output) else 0)
    for _ in range(2):
        carts.finish_abandoned_carts(spark, output, checkpoint, 20)
    got = spark.read.schema(carts.CART_SCHEMA).parquet(output).select("user_id", "item_id", "cart_time").collect()
    assert sorted(map(tuple, got)) == abandoned(rows, 20)
    assert (reported[1] > 0 and reported[3] > reported[1]) == (disorder is not None)
