"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tidewater.llm.words import mix64, split_words


@dataclass
class ShingleTable:
    """Different shingles of a slice of texts: text i owns ``hashes[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of the words themselves, alike in every task."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    n = max(len(hashes) - size + 1, 0)
    rolled = np.full(n, size, np.uint64)
    for i in range(size):
        rolled = mix64(rolled * np.uint64(3) + hashes[i : i + n])
    return rolled


def repeats(owners: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose (owner, value) occurs more than once, and those of them that come first."""
    keys = mix64(values + mix64(owners.astype(np.uint64) + np.uint64(1)))
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(again, keys), len(again) - 1)
    places = np.flatnonzero(again[at] == keys)
    return places, places[np.unique(keys[places], return_index=True)[1]]


def shingle_sets(texts: pa.Array, size: int) -> ShingleTable:
    """Different ``size``-word shingles of each text, A-Z lower-cased.

    A text with fewer words has its whole word sequence as its one shingle; one
    without words has none.
    """
    table = split_words(texts)
    hashes = word_hashes(pc.ascii_lower(table.vocabulary))[table.codes]
    windows, owners, counts = window_hashes(hashes, size), table.owners, table.counts
    keep = owners[: len(windows)] == owners[len(owners) - len(windows) :]
    values, owner = windows[keep], owners[: len(windows)][keep]
    for words in range(1, size):
        short = np.flatnonzero(counts == words)
        values = np.concatenate([values, window_hashes(hashes, words)[table.starts[short]] if len(short) else short.astype(np.uint64)])
        owner = np.concatenate([owner, short])
    different = np.ones(len(values), bool)
    places, first = repeats(owner, values)
    different[places] = False
    different[first] = True
    values, owner = values[different], owner[different]
    order = np.argsort(owner, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(counts)))])
    return ShingleTable(starts.astype(np.int64), values[order])


def set_digests(sets: ShingleTable) -> tuple[np.ndarray, np.ndarray]:
    """128 bits, in two parts, that depend on the set alone and not on its order."""
    parts = []
    for salt in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(sets.hashes ^ np.uint64(salt)), dtype=np.uint64)])
        parts.append((sums[sets.starts[1:]] - sums[sets.starts[:-1]]).view(np.int64))
    return parts[0], parts[1]
