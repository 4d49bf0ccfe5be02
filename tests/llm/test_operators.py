"""The operators on small rows, odd ones included, against plain models."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import exact_dedup, mixing, ngram_join, packing, quality, sharding, url_rules, warc
from tidewater.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, content string"
TEXTS = [None, "", "a b", "a b", "a b ", "é x", "word " * 30000, "a b", "\n\n"]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the test, with an extra column named like an inner one."""
    return spark.createDataFrame([(i, t, [None, "s", "t"][i % 3], "x") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, empty):
    rows = {r["doc_id"]: r for r in exact_dedup.exact_groups(docs, "doc_id", "text", keep_largest=True).collect()}
    for i, t in enumerate(TEXTS):
        same = [j for j, u in enumerate(TEXTS) if (u or "") == (t or "")]
        assert tuple(rows[i])[1:] == (max(same), len(same), i == max(same), hashlib.sha256((t or "").encode()).hexdigest())
    weak = exact_dedup.exact_groups(docs, "doc_id", "text", hashed=lambda c: F.lit("all collide")).collect()
    assert {r["doc_id"]: r["group_size"] for r in weak} == {i: r["group_size"] for i, r in rows.items()}
    assert exact_dedup.drop_exact_copies(docs, "doc_id", "text").count() == len({t or "" for t in TEXTS})
    assert exact_dedup.exact_groups(empty, "doc_id", "text").count() == 0


def test_shards(spark, docs, empty):
    rows = sharding.assign_shards(spark.range(3000), "id", 16).collect()
    assert all(r["grown_shard"] in (r["shard"], 16) for r in rows) and 100 < sum(r["grown_shard"] == 16 for r in rows) < 260
    for shard in range(16):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    sums = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in sharding.document_shards(docs).collect()}
    assert sums == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(TEXTS)}
    assert sharding.document_shards(empty).count() == 0


def test_mix(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def test_fit_and_packing(docs, empty):
    counts = {7: 3, 5: 2, 3: 9, 2: 1}
    pieces, windows = [length for length in sorted(counts, reverse=True) for _ in range(counts[length])], []
    for p in pieces:  # best fit decreasing, one by one
        room = min((w for w in windows if 10 - sum(w) >= p), key=lambda w: 10 - sum(w), default=None)
        windows.append([p]) if room is None else room.append(p)
    runs = packing.fit_lengths(counts, 10)
    assert sorted({r[0] for r in runs.tolist()}) == [2, 3, 5, 7] and runs[:, 2].max() < len(windows)
    rows = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    by = {}
    for r in rows:
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in by.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    assert sum(r["length"] for r in rows if r["doc_id"] == 6) == 30001 and sorted(by) == list(range(len(by)))
    assert packing.pack_documents(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_quality(spark, docs, empty):
    good = "\n".join(" ".join(f"word{i}x{j}" for j in range(12)) + "." for i in range(9))
    menu = good + "\nHome\nAbout us"
    noise = " ".join(f"w{i}###" for i in range(50)) + "."
    df = spark.createDataFrame([(1, good, "s", "x"), (2, menu, "s", "x"), (3, noise, "s", "x"), (4, good + "\n" + good, "s", "x")], SCHEMA)
    rows = {r["doc_id"]: r for r in quality.judge_documents(df).collect()}
    assert [rows[i]["kept"] for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert rows[3]["n_symbols"] == 150 and rows[4]["n_dup_lines"] == 9 and rows[4]["n_repeat_words"] == rows[4]["n_words"]
    assert {r["text"] for r in quality.clean_documents(df).collect()} == {good}
    assert not any(r["kept"] for r in quality.judge_documents(docs).collect()) and quality.judge_documents(empty).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


def test_url_verdicts_pass_to_aliases(spark):
    link = '<link href="http://bad.test/x" rel="canonical">'
    rows = [(1, "http://BAD.test/x?q#f", None), (2, "http://copy.test/", link.replace("/x", "/x?q")), (3, "nothing", ""), (4, None, None), (5, "http://good.test/", link.replace("/x", "/x?q"))]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(df, [("block", "bad.test", "/")]).collect()}
    assert got[1] == ("bad.test", "/x", "bad.test/", "block") and got[2] == ("copy.test", "/", None, "block")
    assert got[3] == got[4] == ("", "", None, "allow")
    allowed = url_rules.judge_urls(df, [("block", "bad.test", "/"), ("allow", "good.test", "/")])
    assert {r["page_id"]: r["verdict"] for r in allowed.collect()} == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}


def test_archive_round_trip(spark, tmp_path):
    html = ["<p>é</p>", None, "", "<p>é</p>", "a\r\n\r\nWARC/1.1\r\nb\n", "x" * 300000, "tail\r\n\r\n", "\n"]
    df = spark.createDataFrame([(i, f"http://h.test/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archive(df, str(tmp_path / "archive"), "2026-02-02T00:00:00Z")
    captures = warc.assemble_captures(warc.read_archive(spark, str(tmp_path / "archive")))
    bodies = {int(dict(r["metadata"]["fields"])["page-id"]): bytes(r["response"]["payload"]) for r in captures.collect()}
    rows = {r["page_id"]: tuple(r)[1:] for r in warc.capture_digests(captures).collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        first = min(j for j, o in enumerate(html) if (o or "") == (h or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[i] == (len(data), digest, "response" if i == first else "revisit", None if i == first else first)
        assert bodies[i] == (data if i == first else b"")


def test_archive_of_repeated_pages(spark, tmp_path):
    rows = [(1, "http://h.test/", "same"), (1, "http://h.test/", "same"), (2, "http://h.test/2", "same")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archive"), "2026-02-02T00:00:00Z")
    found = warc.capture_digests(warc.assemble_captures(warc.read_archive(spark, str(tmp_path / "archive")))).collect()
    assert sorted((r["page_id"], r["refers_to"]) for r in found if r["refers_to"]) == [(2, 1)] and len(found) == 3


def test_mixed_documents_without_ids_stay(spark):
    docs = spark.createDataFrame([(None, "a b c", "s"), (1, "d e f", "s"), (1, "d e f", "s")], "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, share=2.0)
    assert sorted(r["text"] for r in mixing.repeat_documents(docs, mix).collect()) == ["a b c"] * 2 + ["d e f"] * 4


def test_columns_named_like_inner_ones(spark):
    names = ["dropped", "mixed_copies", "mixed_copy", "mixed_id", "time", "copies", "hash", "best", "component_id", "a.b"]
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(i, t, "s", *names) for i, t in enumerate([text, text, f"{text} more", "other words here", None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names))
    for kept, ids in [
        (ngram_join.keep_one_of_similar(docs), [0, 3, 4, 5]), (exact_dedup.drop_exact_copies(docs, "doc_id", "text"), [0, 2, 3, 4]),
        (mixing.repeat_documents(docs, mixing.mix_sources(docs, share=2.0)), [0, 0, 1, 1, 2, 2, 3, 3]),
    ]:
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect())) == [rows[i] for i in ids]
