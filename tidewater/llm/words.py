"""Words of whole texts as integer codes, for NumPy work inside Arrow tasks.

A word is a longest run of characters other than the ASCII blank, tab, line
feed, vertical tab, form feed and carriage return.  Other white space (such as
a no-break space) belongs to the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at a time; a single longer text forms a slice of its own.
SLICE_BYTES = 4 << 20


@dataclass
class WordTable:
    """Words of a slice of texts: text i owns ``codes[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def split_words(texts: pa.Array) -> WordTable:
    """Split texts into words; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(texts)
    words = pc.dictionary_encode(lists.flatten())
    codes = words.indices.to_numpy(zero_copy_only=False)
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    blank = pc.index(words.dictionary, pa.scalar("", words.dictionary.type)).as_py()
    if blank >= 0:  # leading or trailing white space leaves empty pieces
        full = codes != blank
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        codes = codes[full]
    return WordTable(starts, codes, words.dictionary)


def byte_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds at most ``limit`` bytes of the column, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        upto = max(int(np.searchsorted(ends, before + limit, side="right")), at + 1)
        yield batch.slice(at, upto - at)
        at = upto


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one (multiply and xor-shift rounds)."""
    x = values.astype(np.uint64, copy=True)
    with np.errstate(over="ignore"):
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
    return x
