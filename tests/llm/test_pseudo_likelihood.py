from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pytest

from tidewater.llm.pseudo_likelihood import FEW_WORDS, Network, Shape, score_documents

SCHEMA = "doc_id long, text string"


def test_held_out_texts_score_above_shuffled_ones(spark):
    """Sentences made up for the test: after each colour comes its own fruit."""
    pick, pairs = random.Random(1), [("red", "cherry"), ("green", "lime"), ("yellow", "lemon"), ("blue", "plum")]
    texts = [[w for _ in range(60) for w in pick.choice(pairs)] for _ in range(500)]
    shuffled = [pick.sample(t, len(t)) for t in texts[:50]]
    rows = [(i, " ".join(t)) for i, t in enumerate([*texts, *shuffled])] + [(900, None), (901, " "), (902, "red")]
    scored = {r["doc_id"]: r for r in score_documents(spark.createDataFrame(rows, SCHEMA), Shape(frequent=8, shared=4, rate=0.1)).collect()}
    assert len(scored) == len(rows)
    wins = sum(scored[i]["mean_log_likelihood"] > scored[500 + i]["mean_log_likelihood"] + 0.3 for i in range(50))
    assert wins == 50
    assert scored[900]["log_likelihood"] == scored[901]["log_likelihood"] == 0 and scored[900]["mean_log_likelihood"] is None


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("held", [0, 12, 1000])
def test_probabilities_of_all_words_sum_to_one(spark, held):
    """One text per word, all with the same empty surroundings; rare words share units."""
    words = [f"w{i}" for i in range(60)]
    rows = [(i, w) for i, w in enumerate(words)] + [(100 + i, " ".join(words[: i + 1])) for i in range(40)]
    scored = {r["doc_id"]: r["log_likelihood"] for r in score_documents(spark.createDataFrame(rows, SCHEMA), Shape(frequent=8, shared=4), held).collect()}
    assert len(scored) == len(rows)
    assert sum(math.exp(scored[i]) for i in range(60)) == pytest.approx(1, abs=1e-4)


def test_units_grow_with_the_vocabulary():
    assert Shape().grown(1000) == Shape() and Shape().grown(8 * FEW_WORDS).units == 2 * Shape().units


def test_scoring_works_in_place():
    """The scores of all units are the largest table; a copy of it costs more time than its numbers."""
    shape, words = Shape(), 2048
    network, units = Network(shape), np.arange(words) % shape.units
    context = np.stack([units] * 2 * shape.reach, axis=1)
    tracemalloc.start()
    network.log_probabilities(context, units)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * 4 * words * shape.units
