"""Fill-in-the-middle rearrangement of texts.

A text is cut at two token boundaries into prefix, middle and suffix, which are
put in another order behind marks, so that a model learns to fill a gap.

A cut is named by the number of tokens before it.  A learned rank index turns
that number into a place in the text: straight segments predict every boundary
to within one signed byte, and the stored residual corrects the prediction to
the exact place.  It takes about a byte per token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import byte_slices

WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
# A segment covers at most so many boundaries, and predicts each to within FARTHEST bytes.
LONGEST_SEGMENT, FARTHEST = 4096, 127
ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass
class RankIndex:
    """Boundary ``r`` lies at its segment's ``base + slope * (r - first)``, rounded, plus ``residuals[r]``."""

    first: np.ndarray
    base: np.ndarray
    slope: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, places: np.ndarray) -> RankIndex:
        """Halve segments until a straight line through their ends is near enough to every boundary."""
        first, base, slope = [], [], []
        residuals = np.zeros(len(places), np.int8)
        starts, size = np.arange(0, len(places), LONGEST_SEGMENT), LONGEST_SEGMENT
        while len(starts):
            ranks = np.minimum(starts[:, None] + np.arange(size), len(places) - 1)
            own = places[ranks]
            steps = ranks - starts[:, None]
            slopes = (own[:, -1] - own[:, 0]) / np.maximum(steps[:, -1], 1)
            off = own - own[:, :1] - np.rint(slopes[:, None] * steps).astype(np.int64)
            near = (np.abs(off) <= FARTHEST).all(1)
            first.append(starts[near]), base.append(own[near, 0]), slope.append(slopes[near])
            residuals[ranks[near]] = off[near]
            size //= 2
            starts = (starts[~near, None] + [0, size]).ravel()
            starts = starts[starts < len(places)]
        order = np.argsort(np.concatenate([np.zeros(0, np.int64), *first]))
        return cls(*(np.concatenate([np.zeros(0), *c])[order] for c in (first, base, slope)), residuals)

    def places(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, ranks, side="right") - 1
        ahead = np.rint(self.slope[segment] * (ranks - self.first[segment]))
        return (self.base[segment] + ahead).astype(np.int64) + self.residuals[ranks]


def token_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the tokens of all texts end, and how many tokens each text has.

    A token is a word with the white space before it, or white space at the end
    of the text.  Text i owns the bytes ``offsets[i]`` to ``offsets[i + 1]``.
    """
    ends = np.zeros(len(data) + 1, bool)
    ends[1:-1] = ~WHITE[data[:-1]] & WHITE[data[1:]]
    full = np.diff(offsets) > 0
    ends[offsets[1:][full]] = True
    before = np.concatenate([[0], np.cumsum(ends)])
    return np.flatnonzero(ends), before[offsets[1:] + 1] - before[offsets[:-1] + 1]


def cut_places(texts: pa.Array, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of each text, and the bytes before its first and second cut.

    The cuts fall after ``one % (n + 1)`` and ``two % (n + 1)`` of n tokens.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    ends, n = token_ends(data, offsets)
    index = RankIndex.fit(ends)
    before = np.cumsum(n) - n
    units = np.sort(np.stack([one % (n + 1), two % (n + 1)]), axis=0)
    places = [np.where(u > 0, index.places(np.maximum(before + u - 1, 0)) - offsets[:-1], 0) if len(ends) else u * 0 for u in units]
    return n, *places


def fill_in_middle(documents: DataFrame, seed: int, fim_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Rearrange ``fim_percent`` of all texts, ``spm_percent`` of these with the suffix first.

    One row per document: ``doc_id, n`` (tokens), ``form`` (``plain``, ``psm`` or
    ``spm``), ``prefix_chars, middle_chars`` (null if plain) and ``output``.  Seed
    and id decide cuts and form, so equal rows give equal results.  A null text
    counts as empty, a null id as no digits.  Empty texts, and texts that hold a
    mark themselves, stay plain.  Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                texts = part.column("text").cast(pa.large_string())
                one, two, plain, order = (part.column(f"draw{i}").to_numpy() for i in range(4))
                n, first, second = cut_places(texts, one, two)
                forms = np.where(plain % 100 >= fim_percent, "plain", np.where(order % 100 < spm_percent, "spm", "psm")).astype(object)
                forms[(n == 0) | pc.match_substring_regex(texts, "|".join(MARKS)).to_numpy(zero_copy_only=False)] = "plain"
                outputs, heads, middles = texts.to_pylist(), [None] * len(n), [None] * len(n)
                for i in np.flatnonzero(forms != "plain").tolist():
                    text = outputs[i].encode()
                    head, middle, tail = (p.decode() for p in (text[: first[i]], text[first[i] : second[i]], text[second[i] :]))
                    front = [PREFIX, head, SUFFIX, tail] if forms[i] == "psm" else [SUFFIX, tail, PREFIX, head]
                    outputs[i], heads[i], middles[i] = "".join([*front, MIDDLE, middle]), len(head), len(middle)
                columns = [part.column("doc_id"), n, forms, pa.array(heads, pa.int64()), pa.array(middles, pa.int64()), pa.array(outputs, pa.string())]
                yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *draws)
    return rows.mapInArrow(arrange, ARRANGED)


def restored_text(output: Column, form: Column) -> Column:
    """The text as it was before ``fill_in_middle``."""

    def between(start: str, end: str | None) -> Column:
        rest = F.substring_index(output, start, -1)
        return F.substring_index(rest, end, 1) if end else rest

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
