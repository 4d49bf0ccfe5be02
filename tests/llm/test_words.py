from __future__ import annotations

import re

import pyarrow as pa

from tidewater.llm.shingles import shingle_sets
from tidewater.llm.words import byte_slices, split_words

# Two white-space characters outside ASCII stay inside words.
TEXTS = [" a b\n\n c ", "", None, "x y z é", "ÉTÉ été\x0bA", "é" * 5000, "\t", "one", "TWO two"] * 3


def test_words_of_slices():
    batch = pa.record_batch([pa.array(TEXTS)], ["text"])
    for limit in (1, 9, 6000, 1 << 20):
        found = []
        for part in byte_slices(batch, "text", limit):
            table = split_words(part.column("text"))
            words = table.vocabulary.to_pylist()
            found += [[words[c] for c in table.codes[a:b]] for a, b in zip(table.starts, table.starts[1:])]
        assert found == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]


def test_shingles_of_slices_equal_those_of_the_whole():
    texts = pa.array(TEXTS)
    whole = shingle_sets(texts, 2)
    for i in range(len(TEXTS)):
        one = shingle_sets(texts[i : i + 1], 2)
        assert sorted(one.hashes) == sorted(whole.hashes[whole.starts[i] : whole.starts[i + 1]])
    assert shingle_sets(pa.array(["A b"]), 2).hashes == shingle_sets(pa.array(["a B"]), 2).hashes
