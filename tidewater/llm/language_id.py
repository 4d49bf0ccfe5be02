"""Language identification by cross-parsing.

A text is read as a chain of phrases, each the longest that occurs in a
language's sample.  Text in the sample's language needs few, long phrases;
other text needs many.  Phrase for phrase, a pointer into the sample costs as
many bits as the sample's length takes; the language with the shortest code wins.

A suffix automaton of each sample recognises exactly the strings that occur in
it.  Written out as a table over the bytes in use, and with every dead end led
back to the start as a new phrase, it takes one look-up per byte and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import byte_slices

# Sample of each language: so many passages of so many characters at most.
PASSAGES, PASSAGE_CHARS = 64, 512
# Texts are read in pieces of so many bytes, side by side; each begins a phrase.
PIECE_BYTES = 1024
BETWEEN = b"\0"  # between passages: no phrase crosses it
UNDETERMINED = "und"


def plain_letters(texts: pa.Array) -> pa.Array:
    """Lower-case words with one blank before, between and after them."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = pc.replace_substring_regex(texts, r"[^\pL\pM]+", " ")
    blank, nothing = pa.scalar(" ", words.type), pa.scalar("", words.type)
    return pc.binary_join_element_wise(blank, pc.utf8_trim(words, " "), blank, nothing)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every string inside ``text``."""
    follow, link, length, last = [{}], [-1], [0], 0
    for byte in text:
        new = len(follow)
        follow.append({}), link.append(0), length.append(length[last] + 1)
        at, last = last, new
        while at >= 0 and byte not in follow[at]:
            follow[at][byte] = new
            at = link[at]
        if at < 0:
            continue
        known = follow[at][byte]
        if length[known] > length[at] + 1:  # also ends longer strings: split off the shorter ones
            copy = len(follow)
            follow.append(dict(follow[known])), link.append(link[known]), length.append(length[at] + 1)
            link[known] = copy
            while at >= 0 and follow[at].get(byte) == known:
                follow[at][byte] = copy
                at = link[at]
            known = copy
        link[new] = known
    return follow


@dataclass
class PhraseParser:
    """``steps[row + symbols[byte]]`` is twice the next row, plus 1 where a new phrase begins."""

    symbols: np.ndarray
    steps: np.ndarray
    bits: float

    @classmethod
    def of(cls, sample: bytes) -> PhraseParser:
        follow = suffix_automaton(sample)
        used = sorted(set(sample) - set(BETWEEN))
        width = len(used) + 1  # symbol 0: bytes that the sample lacks
        symbols = np.zeros(256, np.int32)
        symbols[used] = np.arange(1, width)
        start = np.zeros(width, np.int64)
        for byte, state in follow[0].items():
            start[symbols[byte]] = state
        start[0] = 0
        steps = np.tile(2 * width * start + 1, (len(follow), 1))
        for row, moves in zip(steps[1:], follow[1:]):
            for byte, state in moves.items():
                if symbols[byte]:
                    row[symbols[byte]] = 2 * width * state
        return cls(symbols, steps.ravel().astype(np.int32), float(np.log2(len(sample) + 1)))

    def phrases(self, pieces: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases of each column of bytes.  Columns are ordered by length, longest first."""
        counts = np.zeros(len(lengths), np.int64)
        row = np.zeros(len(lengths), np.int32)
        symbols = self.symbols[pieces]
        active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(len(pieces)), side="right")
        for line, n in zip(symbols, active):
            step = self.steps[row[:n] + line[:n]]
            row = step >> 1
            counts[:n] += step & 1
        return counts


@lru_cache(maxsize=1)
def _parsers(samples: tuple[bytes, ...]) -> list[PhraseParser]:
    return [PhraseParser.of(sample) for sample in samples]


def phrase_counts(texts: pa.Array, parsers: list[PhraseParser]) -> np.ndarray:
    """Phrases of every text (rows) in every language (columns)."""
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    pieces = -(-np.diff(offsets) // PIECE_BYTES)
    owner = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = offsets[owner] + nth * PIECE_BYTES
    length = np.minimum(offsets[owner + 1] - begin, PIECE_BYTES)
    order = np.argsort(-length, kind="stable")
    owner, begin, length = owner[order], begin[order], length[order]
    places = begin + np.arange(length.max(initial=0))[:, None]
    columns = data[np.minimum(places, len(data) - 1)] if len(data) else np.zeros((0, 0), np.uint8)
    return np.stack([np.bincount(owner, p.phrases(columns, length), len(texts)) for p in parsers], axis=1)


@dataclass
class LanguageModel:
    """A sample of each language, and the bits that its share of the documents costs."""

    languages: list[str]
    samples: tuple[bytes, ...]
    rarity: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and its probability, for texts as ``plain_letters`` leaves them."""
        parsers = _parsers(self.samples)
        bits = phrase_counts(texts, parsers) * np.array([p.bits for p in parsers]) + self.rarity
        best = bits.argmin(1)
        return np.array(self.languages, object)[best], 1 / np.exp2(bits.min(1)[:, None] - bits).sum(1)


def learn_languages(labelled: DataFrame, passages: int = PASSAGES, passage_chars: int = PASSAGE_CHARS) -> LanguageModel:
    """Take up to ``passages`` passages of ``passage_chars`` characters from the texts of each language.

    ``labelled`` has ``text`` and ``lang``; rows without either are passed over.
    Hashes of the texts choose the passages, so copies of a text count once and
    neither order nor partitioning matters.
    """
    known = labelled.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = dict(known.groupBy("lang").count().orderBy("lang").collect())  # one row per language
    bucket = known.select("lang", F.xxhash64("text").alias("hash"), F.left("text", F.lit(passage_chars)).alias("text"))
    bucket = bucket.withColumn("bucket", F.pmod("hash", F.lit(passages)))
    first = Window.partitionBy("lang", "bucket").orderBy("hash", "text")
    chosen = bucket.withColumn("place", F.row_number().over(first)).where("place = 1").orderBy("lang", "bucket").select("lang", "text").collect()
    texts = {lang: [r["text"] for r in chosen if r["lang"] == lang] for lang in counts}
    samples = tuple(BETWEEN.join(t.encode() for t in plain_letters(pa.array(texts[lang])).to_pylist()) for lang in counts)
    return LanguageModel(list(counts), samples, -np.log2(np.array(list(counts.values()), float) / max(sum(counts.values()), 1)))


def identify_languages(documents: DataFrame, model: LanguageModel, *kept: Column) -> DataFrame:
    """Predict the language of every whole text: ``doc_id``, the columns ``kept``, ``lang_pred`` and ``score``.

    ``score`` is the probability of the language among those learned.  A text that
    is null or has no letter is ``und`` with score 0, as is every text when no
    language was learned.  Only texts are looked at.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                texts = plain_letters(part.column("text"))
                lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
                lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
                if model.languages and lettered.any():
                    lang[lettered], score[lettered] = model.predict(texts.filter(pa.array(lettered)))
                columns = [c for name, c in zip(part.schema.names, part.columns) if name != "text"]
                names = [name for name in part.schema.names if name != "text"]
                yield pa.record_batch([*columns, pa.array(lang, pa.string()), pa.array(score)], [*names, "lang_pred", "score"])

    rows = documents.select("doc_id", *kept, "text")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes if name != "text")
    return rows.mapInArrow(predict, f"{fields}, lang_pred string, score double")
