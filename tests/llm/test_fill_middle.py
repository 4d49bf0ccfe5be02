"""Texts here are made up for the test."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import fill_middle

TEXTS = [None, "", " ", "a", "a b", " a\tb \n", "é x y ü", "\n\nüber  alles \v\f", "has <M> in it", "word " * 30000, "x" * 5000 + " y" * 9000 + " " * 700 + "z", "a b"]


def by_hand(doc_id: int | None, text: str | None) -> tuple:
    """The same rules, text by text."""
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    p, m, s = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    form = "spm" if h[3] % 100 < 80 else "psm"
    return len(tokens), form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


def test_rank_index_is_exact():
    rng = np.random.default_rng(0)
    for places in (np.cumsum(rng.integers(1, 12, 9000)), np.cumsum(rng.choice([1, 5000], 700)), np.array([3]), np.zeros(0, int)):
        index = fill_middle.RankIndex.fit(places)
        assert index.places(np.arange(len(places))).tolist() == places.tolist()
    assert len(fill_middle.RankIndex.fit(np.arange(9000) * 6).first) == 3  # even tokens need few segments


def test_arranged_as_by_hand_and_restored(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 8)] + [(None, "no id at all", "x"), (3, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = fill_middle.fill_in_middle(docs, seed=42)
    back = got.withColumn("restored", fill_middle.restored_text(F.col("output"), F.col("form"))).collect()
    expected = sorted(((d, *by_hand(d, t), t or "") for d, t, _ in rows), key=str)
    assert sorted(map(tuple, back), key=str) == expected
    assert {r["form"] for r in back} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0), seed=42).count() == 0
