"""Texts here are made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidewater.llm import language_id, queries

SCHEMA = "doc_id long, text string, lang string, score string"


def fewest_phrases(text: bytes, sample: bytes) -> int:
    """Phrases of a text, taken one after the other with plain searches."""
    phrases, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        phrases, at = phrases + 1, end
    return phrases


def test_phrases_equal_plain_searches():
    rng = np.random.default_rng(1)

    def drawn(letters: bytes, n: int) -> bytes:
        return bytes(rng.choice(list(letters), n).tolist())

    samples = [drawn(b"abc ", 400), b"\0".join([b"abab cab", b"cc", b"ba"]), b""]
    texts = [drawn(b"abcd ", n) for n in (1, 2, 7, 60, 300, 1024, 2500)] + [b""]
    got = language_id.phrase_counts(pa.array([t.decode() for t in texts], pa.large_string()), [language_id.PhraseParser.of(s) for s in samples])
    size = language_id.PIECE_BYTES
    assert got.tolist() == [[sum(fewest_phrases(t[i : i + size], s) for i in range(0, len(t), size)) for s in samples] for t in texts]


def test_odd_texts(spark):
    rows = [(i, text, lang, "x") for i, (text, lang) in enumerate([
        ("the cat sat on the mat and the dog", "en"), ("der Hund und die Katze sind auf der Wiese", "de"), ("die Katze und der Hund", "de"),
        (None, "de"), ("", "en"), ("12 !? 34", "en"), ("THE DOG AND THE CAT", None), ("und die Wiese " * 20000, None), ("東京", None), ("der Hund und die Katze", "de"),
    ])] + [(None, "the mat", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.learn_languages(docs)
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs, model, F.col("lang").alias("known")).collect()}
    assert [got[i]["lang_pred"] for i in (*range(8), None)] == ["en", "de", "de", "und", "und", "und", "en", "de", "en"]
    assert got[8]["lang_pred"] in ("en", "de") and got[3]["score"] == 0 and all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language_id.learn_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pairs = queries.document_languages(spark, folder).where("held_out").join(queries.documents(spark, folder), "doc_id")
    right, total = pairs.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert right >= 0.98 * total > 0
