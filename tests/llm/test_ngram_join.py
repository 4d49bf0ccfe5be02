"""Near duplicates against a comparison of all pairs that share a shingle."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest

from tidewater.llm import ngram_join
from tidewater.llm.queries import documents

SCHEMA = "doc_id long, text string, extra string"


def brute_force(rows, words, percent):
    """{doc_id: (set size, component)} by comparing every pair with a common shingle."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[doc] = {tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set()
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    shared = defaultdict(list)
    for d, s in sets.items():
        for t in s:
            shared[t].append(d)
    pairs = {(a, b) for ds in shared.values() for i, a in enumerate(ds) for b in ds[i + 1 :]}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {d: (len(s), root(d)) for d, s in sets.items()}


def result(df, words, percent):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(df, words, percent).collect()}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_sample_documents(spark, data_root, words, percent):
    docs = documents(spark, os.path.join(data_root, "sf0.01"))
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert result(docs, words, percent) == brute_force(rows, words, percent)


def test_large_group_over_many_blocks(spark, monkeypatch):
    """Copies of one text with a few words changed, around the threshold, plus odd rows."""
    monkeypatch.setattr(ngram_join, "BLOCK", 7)
    pick = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    rows = [(1000 - i, " ".join(pick.choice(["x", "y", f"z{i}"]) if pick.random() < i / 2500 else w for w in base)) for i in range(120)]
    rows += [(2000, None), (2001, ""), (2002, " \n\t"), (2003, "one two"), (2004, "ONE\x0btwo"), (2005, "one"), (2006, "one two")]
    rows += [(2007, " ".join(f"long{i}" for i in range(30000))), (2008, " ".join(f"long{i}" for i in range(29000)))]
    df = spark.createDataFrame([(a, b, "e") for a, b in rows], SCHEMA)
    expected = brute_force(rows, 3, 90)
    assert len({c for _, c in expected.values()}) > 8
    assert result(df, 3, 90) == expected


def test_short_texts(spark):
    """Many pairs of short texts, one of which has another word at its end."""
    rows = []
    for i in range(400):
        text = [f"p{i}w{j}" for j in range(12 + i % 9)]
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join([*text, "end"]))]
    df = spark.createDataFrame([(a, b, None) for a, b in rows], SCHEMA)
    for words, percent in [(3, 90), (5, 80)]:
        assert result(df, words, percent) == brute_force(rows, words, percent)


def test_empty_table_and_repeated_rows(spark):
    assert result(spark.createDataFrame([], SCHEMA), 3, 90) == {}
    df = spark.createDataFrame([(1, "a b c d", None), (1, "a b c d", None), (2, "a b c d", None)], SCHEMA)
    assert sorted((r["doc_id"], r["component_id"]) for r in ngram_join.similar_documents(df, 3, 90).collect()) == [(1, 1), (1, 1), (2, 1)]
    assert ngram_join.keep_one_of_similar(df).columns == ["doc_id", "text", "extra"]
