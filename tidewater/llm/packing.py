"""Packing tokenized documents into fixed windows, best fit decreasing.

Documents longer than a window are first cut into full windows.  The rest, from
the longest down, goes where it leaves the least room; a segment tree over
remaining capacities finds that window.  Pieces of equal length are alike, so
the fit is decided on counts per length: its size depends on the window, not on
the number of documents, and it is the same fit as piece by piece.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.memory import lean
from tidewater.llm.numbering import number_rows
from tidewater.llm.storage import stored
from tidewater.llm.words import byte_slices, split_words

# Id that closes every document.
END_ID = 1
# Stands between words encoded together; as a word of its own it is one token.
MARK = "\x01"
# Different words repeat more in larger slices, so fewer are encoded.
TOKEN_SLICE_BYTES = 24 << 20
# Words encoded at a time.
ENCODED_WORDS = 8_000
# Words and ids that a worker keeps for the texts that follow: about a million different words.
KNOWN_BYTES = 48 << 20
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class CapacityTree:
    """Segment tree over capacities 0 .. size: which have an open window?"""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        node = capacity + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least ``length``."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def fit_lengths(counts: dict[int, int], window: int) -> np.ndarray:
    """Best fit decreasing of ``counts[length]`` pieces into windows.

    Returns runs as rows (length, first piece, first window, pieces per window,
    offset): the pieces of a length, numbered from 0, fill windows of equal
    room one after the other.
    """
    tree = CapacityTree(window)
    rooms: dict[int, list[tuple[int, int]]] = {}  # capacity -> (first window, windows)
    runs, opened = [], 0

    def put(capacity: int, first: int, n: int) -> None:
        if n and capacity:
            rooms.setdefault(capacity, []).append((first, n))
            tree.set(capacity, True)

    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            capacity = tree.tightest(length)
            if capacity is None:
                capacity, first, n = window, opened, -(-left // (window // length))
                opened += n
            else:
                first, n = rooms[capacity].pop()
                if not rooms[capacity]:
                    tree.set(capacity, False)
            each = capacity // length
            runs.append((length, placed, first, each, window - capacity))
            full, rest = min(n, left // each), 0
            if full < n and left % each:
                rest = left % each
                put(capacity - rest * length, first + full, 1)
            put(capacity - each * length, first, full)
            used = full + (rest > 0)
            put(capacity, first + used, n - used)
            placed += full * each + rest
            left -= full * each + rest
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _word_ids(words: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every word, end to end, and where each word's begin (one more than words)."""
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    odd = np.flatnonzero(pc.match_substring(words, MARK).to_numpy(zero_copy_only=False))
    plain = words.to_pylist()
    apart = {i: tokenizer.encode(plain[i], add_special_tokens=False).ids for i in odd.tolist()}
    for i in apart:
        plain[i] = ""
    ids = [np.zeros(0, np.uint32)]
    for i in range(0, len(plain), ENCODED_WORDS):  # what the tokenizer returns takes far more memory than the ids
        part = plain[i : i + ENCODED_WORDS]
        joined = [f" {MARK} ".join(part[j : j + 500]) + f" {MARK}" for j in range(0, len(part), 500)]
        ids += [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
    flat = np.concatenate(ids)
    marks = flat == mark[0]
    ends = np.flatnonzero(marks) - np.arange(marks.sum())
    flat, starts = flat[~marks], np.concatenate([[0], ends])
    if apart:
        parts = [np.array(apart[i], np.uint32) if i in apart else flat[starts[i] : starts[i + 1]] for i in range(len(plain))]
        flat, starts = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
    return flat, starts


class KnownWords:
    """Token ids of words met so far, at most ``KNOWN_BYTES`` besides those of the latest slice."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.starts = pa.array([], pa.large_string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def find(self, words: pa.Array) -> np.ndarray:
        """Where each of these different words stands; those not met yet are encoded."""
        at = pc.index_in(words, value_set=self.words)
        fresh = words.filter(at.is_null())
        if self.words.nbytes + self.ids.nbytes + self.starts.nbytes + fresh.nbytes > KNOWN_BYTES:
            self._forget()
            at, fresh = pa.nulls(len(words), pa.int32()), words
        found = pc.fill_null(at, 0).to_numpy().astype(np.int64)
        if len(fresh):
            ids, starts = _word_ids(fresh, self.tokenizer)
            found[at.is_null().to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(fresh))
            self.words = pa.concat_arrays([self.words, fresh])
            self.starts = np.concatenate([self.starts, starts[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        return found


@lru_cache(maxsize=1)
def _known_words(definition: str) -> KnownWords:
    """Shared by the tasks that a worker runs one after the other."""
    return KnownWords(_tokenizer(definition))


def token_ids(texts: pa.Array, tokenizer, known: KnownWords | None = None) -> Iterator[np.ndarray]:
    """Token ids of each text.

    The tokenizer drops white space and never joins words, so every different
    word is encoded once, and not at all if it is among the ``known`` ones.
    """
    table = split_words(texts)
    known = known or KnownWords(tokenizer)
    codes = known.find(table.vocabulary)[table.codes]
    ids, starts = known.ids, known.starts
    for a, b in zip(table.starts[:-1].tolist(), table.starts[1:].tolist()):
        own = codes[a:b]
        sizes = starts[own + 1] - starts[own]
        ends = np.cumsum(sizes)
        yield ids[np.repeat(starts[own] - ends + sizes, sizes) + np.arange(ends[-1] if b > a else 0)]


def cut_documents(documents: DataFrame, definition: str, window: int) -> DataFrame:
    """Tokenize whole texts and cut them into full windows and a rest, see ``PIECES``."""

    @lean
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known_words(definition)
        for batch in batches:
            for part in byte_slices(batch, "text", TOKEN_SLICE_BYTES):
                rows = []
                for doc, ids in zip(part.column("doc_id").to_pylist(), token_ids(part.column("text"), known.tokenizer, known)):
                    own = np.append(ids, np.uint32(END_ID)).astype("<u4")
                    rows += [(doc, s, min(window, len(own) - s), zlib.crc32(own[s : s + window]), len(own)) for s in range(0, len(own), window)]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(documents: DataFrame, tokenizer_file: str, window: int = 2048) -> DataFrame:
    """Place every token of every document in a sequence of at most ``window`` tokens.

    One row per piece: ``doc_id, start`` (tokens of the document before it),
    ``length, ids_crc32, doc_tokens, sequence_id, offset``.  A null or empty
    text is its end token alone.  Repeated rows are packed as often as they
    occur.  Sequences and offsets have no gaps.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    pieces = stored(cut_documents(documents, definition, window), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `window` rows
    runs = fit_lengths(counts, window)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    spread = 1 << 48  # above any count of pieces
    run_keys = runs[:, 0] * spread + runs[:, 1]

    @lean
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            _, before, first, each, offset = runs[np.searchsorted(run_keys, length * spread + number, side="right") - 1].T
            nth = number - before
            columns = [*batch.columns[:-1], pa.array(first + nth // each), pa.array(offset + nth % each * length)]
            yield pa.record_batch(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = number_rows(pieces, ["length"], ["doc_id", "start"], "number")
    return numbered.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
