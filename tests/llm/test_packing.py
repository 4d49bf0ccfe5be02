"""Token ids equal the tokenizer's own.  Texts are made up for the test."""

from __future__ import annotations

import os

import pyarrow as pa
from tokenizers import Tokenizer

from tidewater.llm import packing

TEXTS = [None, "", " \n", "The Cat's  on\tthe mat.", "é É é ΑΣ 東京 12.5% it's", f"a {packing.MARK} b{packing.MARK}c", "the " * 3000, "x" * 400]


def test_ids_equal_the_tokenizers(monkeypatch):
    monkeypatch.setattr(packing, "ENCODED_WORDS", 3)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = [ids.tolist() for ids in packing.token_ids(pa.array(TEXTS), tokenizer)]
    assert got == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
    assert list(packing.token_ids(pa.array([], pa.string()), tokenizer)) == []


def test_known_words_are_not_encoded_again(monkeypatch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    known, encoded, encode = packing.KnownWords(tokenizer), [], packing._word_ids
    monkeypatch.setattr(packing, "_word_ids", lambda words, t: encoded.append(words.to_pylist()) or encode(words, t))
    slices = [["the cat's mat", None], ["a cat's the hat", "mat"], ["the mat"], [" "], ["1 2 the"], ["x" * 900], ["cat's", "the"]]
    monkeypatch.setattr(packing, "KNOWN_BYTES", 900)
    for texts in slices:
        got = [ids.tolist() for ids in packing.token_ids(pa.array(texts, pa.string()), tokenizer, known)]
        assert got == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    words = [sorted(set(words) - {""}) for words in encoded]
    assert [w for w in words if w] == [["cat's", "mat", "the"], ["a", "hat"], ["1", "2"], ["x" * 900], ["cat's", "the"]]
