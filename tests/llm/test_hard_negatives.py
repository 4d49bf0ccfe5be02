"""Mined negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives, queries


def by_hand(rows: list[tuple], anchors: set[int], positives: int = 5, negatives: int = 3) -> list[tuple]:
    rows = [r for r in rows if None not in r]
    out = []
    for i, (anchor, label, vector) in enumerate(rows):
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), d, k) for j, (d, k, v) in enumerate(rows) if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(-s, d) for s, d, k in scored if k != label and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(anchor, positive, rank, d, -p, s) for rank, (s, d) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def mined(spark, rows: list[tuple], anchors: set[int]) -> list[tuple]:
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<int>, number string")
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("id").isin(*anchors)).collect()))


@pytest.fixture
def small_tree(monkeypatch):
    """Sizes that give these few rows a tree of several levels and leaves of several tiles."""
    for name, value in {"SAMPLE_ROWS": 60, "TILE_ROWS": 16, "TILE_ANCHORS": 4}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    monkeypatch.setattr(hard_negatives.Tree.grow.__func__, "__defaults__", (3, 8))


def test_equals_brute_force(spark, small_tree):
    rng = np.random.default_rng(3)
    centers = rng.integers(-200, 200, (6, 5))
    rows = [(i, int(rng.integers(3)), (centers[i % 6] + rng.integers(-30, 30, 5)).tolist()) for i in range(300)]
    rows += [rows[7]] * 40 + [(300, None, [1] * 5), (301, 1, None), (None, 1, [9] * 5), (302, 1, [0] * 5), (303, 2, [-5] * 5)]
    anchors = {*range(0, 300, 20), 7, 302, 303}
    got = mined(spark, rows, anchors)
    assert got == by_hand(rows, anchors) and len(got) > 100


def test_far_clusters_are_left_out():
    points = np.concatenate([np.random.default_rng(i).normal(40 * i, 1, (50, 3)) for i in range(4)])
    tree = hard_negatives.Tree.grow(points, 4, 60)
    leaf = tree.leaf_of(points)
    near = tree.reached(points[:1], np.zeros(1), np.array([5.0]))
    assert near[0, leaf[0]] and near.sum() == 1


def test_odd_tables(spark):
    assert mined(spark, [], {1}) == [] == mined(spark, [(1, 1, [1, 2])], {2}) == mined(spark, [(1, 1, [1, 2])], {1})
    uneven = [(1, 1, [100, 5]), (2, 1, [90]), (3, 2, [60, 1, 4]), (4, 2, []), (5, 2, [2**24, 2**24])]
    filled = [(i, k, [*v, 0, 0, 0][:3]) for i, k, v in uneven]
    assert mined(spark, uneven, {1, 2, 5}) == by_hand(filled, {1, 2, 5}) != []


def test_stored_embeddings(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 0.3, 4).tolist(), i % 4) for i in range(120)]
    rows += [(120, [1.0, None, 1.0, 1.0], 1), (121, [1.0, float("nan"), 1.0, 1.0], 1), (122, [1.0, float("inf"), 1.0, 1.0], 1), (123, None, 1), (124, [1.0] * 4, None)]
    spark.createDataFrame(rows, queries.EMBEDDINGS_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(i, (k + 1) % 10 if i % 7 == 0 else k, np.floor(256 * np.float32(v).astype(float)).astype(int).tolist()) for i, v, k in rows[:120]]
    assert sorted(map(tuple, queries.hard_negatives(spark, str(tmp_path)).collect())) == by_hand(whole, {0, 50, 100})
