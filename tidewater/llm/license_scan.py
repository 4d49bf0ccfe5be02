"""License texts and notices inside documents.

Templates and documents are fingerprinted alike: of every few neighbouring word
sequences the one with the smallest hash stands for all (winnowing).  A
document's fingerprints look up templates in an inverted index; where one hits,
the template is aligned with the words around it, allowing for inserted,
missing and changed words within a band.  The words that tell a license from
its neighbours must all be there, and of overlapping finds the one with most
words is reported.  Templates shorter than a fingerprint, such as
``License: MIT``, are their own fingerprint and must stand as written.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shingles import window_hashes, word_hashes
from tidewater.llm.words import WordTable, byte_slices, split_words

# Words in a fingerprint, and how many neighbouring ones it stands for: 4 equal words in a row always hit.
GRAM, WINNOW = 3, 2
# Reported from this share of the template's words.
LEAST_PERCENT = 80
PUNCTUATION = ".,;:!?\"'()[]<>*#/"

# A template is aligned where one in so many of its words begins a fingerprint met nearby.
SPARSEST = 20
# Templates of more words are aligned along the middle of nearby hits, once for each neighbourhood.
LONG = 64
# Phrases that whole licenses share with no neighbour of theirs.
TELLING = {
    "GPL-2.0": ["GNU General Public License"],
    "GPL-3.0": ["refers to version 3 of the GNU General Public License"],
    "LGPL-2.1": ["GNU Lesser General Public License"],
    "LGPL-3.0": ["refers to version 3 of the GNU Lesser General Public License"],
    "CC-BY-SA-4.0": ["Attribution-ShareAlike 4.0 International Public License"],
}
# SPDX identifiers, each with the license it stands for if that has another name here.
IDENTIFIERS = {
    "Apache-2.0": "", "MIT": "", "ISC": "", "BSD-2-Clause": "", "BSD-3-Clause": "", "MPL-2.0": "", "CC0-1.0": "", "Unlicense": "",
    "CC-BY-4.0": "", "CC-BY-SA-4.0": "", "CC-BY-ND-4.0": "", "CC-BY-NC-4.0": "", "CC-BY-NC-SA-4.0": "", "CC-BY-NC-ND-4.0": "",
    **{f"{name}{end}": name for name in ("GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for end in ("", "+", "-only", "-or-later")},
}
# Ways to name a license by its identifier, and names of one word.
NAMING = ("SPDX-License-Identifier: {}", "License: {}", "license: {}", "{} License", "{} license", "{}-licensed")
NICKNAMES = {"GPLv2": "GPL-2.0", "GPLv3": "GPL-3.0", "LGPLv2.1": "LGPL-2.1", "LGPLv3": "LGPL-3.0", "AGPLv3": "AGPL-3.0"}

# License by SPDX identifier, text, and phrases that must be found unchanged.
Template = tuple[str, str, Sequence[str]]


def load_templates() -> list[Template]:
    """The notices, with telling phrases in braces there, and the whole licenses beside them."""
    folder = files("tidewater.llm") / "licenses"
    notices = [line.split("\t") for line in (folder / "notices.tsv").read_text("utf-8").splitlines()]
    short = [(name, re.sub("[{}]", "", text), re.findall(r"{(.*?)}", text)) for name, text in notices]
    whole = sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))
    names = [(name or i, form.format(i), []) for i, name in IDENTIFIERS.items() for form in NAMING]
    names += [(name, nick + end, []) for nick, name in NICKNAMES.items() for end in ("", "+")]
    return short + [(name, text, TELLING.get(name, [])) for name, text in whole] + names


TEMPLATES = load_templates()


def _hashes(table: WordTable) -> np.ndarray:
    """Hashes of the lower-cased words without outer punctuation."""
    plain = pc.utf8_trim(pc.utf8_lower(table.vocabulary), characters=PUNCTUATION)
    return word_hashes(plain)[table.codes]


def _as_written(words: pa.Array) -> pa.Array:
    """The words without outer punctuation other than a colon."""
    return pc.utf8_trim(words, characters=PUNCTUATION.replace(":", ""))


def fingerprints(words: np.ndarray) -> np.ndarray:
    """Positions of the word sequences that winnowing keeps."""
    grams = window_hashes(words, GRAM)
    if len(grams) <= WINNOW:
        return np.arange(len(grams))
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINNOW)
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int]:
    """Most template words found in order, and the end of the shortest beginning of ``words`` that has them.

    Template word i may stand within ``band`` words of place ``i + shift``.
    """
    best, places = np.zeros(len(words) + 1, np.int64), np.arange(len(words))
    for i, word in enumerate(template):
        met = (words == word) & (np.abs(places - i - shift) <= band)
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + met))
    return int(best[-1]), int(np.argmax(best == best[-1]))


def has_phrase(words: np.ndarray, phrase: np.ndarray) -> bool:
    if len(words) < len(phrase):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any())


class TemplateIndex:
    """Inverted index from fingerprints to the templates and places that have them."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self.names = [name for name, _, _ in templates]
        table = split_words(pa.array([text for _, text, _ in templates]))
        words, starts = _hashes(table), table.starts
        self.words = [words[a:b] for a, b in zip(starts, starts[1:])]
        self.telling = [[_hashes(split_words(pa.array([phrase]))) for phrase in phrases] for _, _, phrases in templates]
        self.least = np.array([max(1, len(own) // SPARSEST) for own in self.words])
        places = [fingerprints(own) for own in self.words]
        grams = np.concatenate([window_hashes(own, GRAM)[at] for own, at in zip(self.words, places)])
        order = np.argsort(grams, kind="stable")
        self.grams, self.places = grams[order], np.concatenate(places)[order]
        self.owners = np.repeat(np.arange(len(places)), [len(at) for at in places])[order]
        short = [(tuple(text.split()), t) for t, (_, text, _) in enumerate(templates) if len(text.split()) < GRAM]
        self.short = dict(reversed(short))
        self.begins, self.goes_on = ({own[at] for own in self.short if len(own) > at} for at in (0, 1))

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every meeting of a fingerprint with a template: index in ``grams``, template, place there."""
        first = np.searchsorted(self.grams, grams)
        n = np.searchsorted(self.grams, grams, side="right") - first
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        return np.repeat(np.arange(len(grams)), n), self.owners[at], self.places[at]

    def short_names(self, table: WordTable) -> dict[int, list[tuple[int, int, int, int]]]:
        """(words, template, first word, end) of templates shorter than a fingerprint, by text."""
        written = _as_written(table.vocabulary)
        begins, goes_on = (pc.is_in(written, pa.array(sorted(own), written.type)).to_numpy(zero_copy_only=False)[table.codes] for own in (self.begins, self.goes_on))
        alone = pc.is_in(written, pa.array([own[0] for own in self.short if len(own) == 1], written.type)).to_numpy(zero_copy_only=False)[table.codes]
        found: dict[int, list[tuple[int, int, int, int]]] = {}
        for at in np.flatnonzero(begins & (alone | np.append(goes_on[1:], False))).tolist():
            text = int(np.searchsorted(table.starts, at, side="right")) - 1
            first, end = int(table.starts[text]), int(table.starts[text + 1])
            own = tuple(written[int(code)].as_py() for code in table.codes[at : min(at + 2, end)])
            for n in (2, 1):
                if len(own) >= n and own[:n] in self.short:
                    found.setdefault(text, []).append((n, self.short[own[:n]], at - first, at - first + n))
                    break
        return found

    def align_all(self, words: np.ndarray, t: int, places: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(template words found, template, first word, end) for template ``t`` and its hits in a text."""
        template, reached, failed = self.words[t], -1, []
        band = max(2, len(template) // 8)
        shifts = np.sort(places - at)
        lows, highs = np.searchsorted(shifts, places - at - band), np.searchsorted(shifts, places - at + band, side="right")
        for i in np.flatnonzero(highs - lows >= self.least[t]).tolist():
            if places[i] < reached:
                continue
            begin = int(places[i] - at[i])
            if len(template) > LONG:
                begin = int(shifts[(lows[i] + highs[i]) // 2])
                if any(abs(begin - other) <= band // 2 for other in failed):
                    continue
            low = max(begin - band, 0)
            region, shift = words[low : max(begin + len(template) + 2 * band, 0)], begin - low
            found, end = align(template, region, shift, band)
            if 100 * found >= LEAST_PERCENT * len(template):
                # The same from behind gives the latest start.
                _, length = align(template[::-1], region[:end][::-1], end - shift - len(template), 2 * band)
                if all(has_phrase(region[end - length : end], phrase) for phrase in self.telling[t]):
                    reached = low + end
                    yield found, t, low + end - length, low + end
                    continue
            failed.append(begin)

    def scan(
        self, words: np.ndarray, owners: np.ndarray, places: np.ndarray, at: np.ndarray, short: list[tuple[int, int, int, int]]
    ) -> Iterator[tuple[str, int, int, int, int]]:
        """(license, template, matched percent, first word, end) of the best finds that don't overlap, ``short`` names included."""
        found = list(short)
        for t in np.flatnonzero(np.bincount(owners, minlength=len(self.words)) >= self.least).tolist():
            own = owners == t
            found += self.align_all(words, t, places[own], at[own])
        best = []
        for n, t, first, end in sorted(found, key=lambda f: (-f[0], len(self.words[f[1]]), f[1:])):
            if all(end <= other[2] or first >= other[3] for other in best):
                best.append((n, t, first, end))
        for n, t, first, end in sorted(best, key=lambda f: f[2]):
            yield self.names[t], t, 100 * n // len(self.words[t]), first, end


def scan_licenses(documents: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """One row per license text found: ``doc_id, license, template, coverage_percent, first_word, end_word``.

    Words are counted from 0 and ``end_word`` is the one after the last.  Null
    and empty texts hold none; repeated rows report theirs again.
    """
    columns = ["doc_id", "license", "template", "coverage_percent", "first_word", "end_word"]
    types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                table = split_words(part.column("text"))
                words, starts, short = _hashes(table), table.starts, index.short_names(table)
                kept = fingerprints(words)
                grams = window_hashes(words, GRAM)[kept]
                owner = np.searchsorted(starts, kept, side="right") - 1
                inside = kept + GRAM <= starts[owner + 1]
                kept, owner, grams = kept[inside], owner[inside], grams[inside]
                hit, template, at = index.look_up(grams)
                docs, edges = np.unique(owner[hit], return_index=True)
                hits = dict(zip(docs.tolist(), zip(edges, [*edges[1:], len(hit)])))
                ids, rows = part.column("doc_id").to_pylist(), []
                for doc in sorted(hits.keys() | short.keys()):
                    (low, high), a, b = hits.get(doc, (0, 0)), starts[doc], starts[doc + 1]
                    rows += [(ids[doc], *found) for found in index.scan(words[a:b], template[low:high], kept[hit[low:high]] - a, at[low:high], short.get(doc, []))]
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    schema = "doc_id long, license string, template int, coverage_percent int, first_word long, end_word long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
