"""Masked pseudo-likelihood: every word predicted from the words on both sides.

Frequent words are units of their own, all others share units by hash.  A small
network sees the units around a masked place and predicts the one behind the
mask.  Tasks train it on their documents, round by round from the average of
the round before, until every document was used once.  Which of a unit's words
stands there follows from how often each occurs in all documents.  A text's
score is the sum of the log-probabilities of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import spread_key
from tidewater.llm.shingles import word_hashes
from tidewater.llm.storage import stored
from tidewater.llm.words import WordTable, byte_slices, split_words

# Words in one gradient step and in one step of scoring; their numbers fit the processor's cache.
STEP = 2048
# So many of the most frequent words have their counts at hand in every task; the others' are joined.
HELD = 1 << 17
# From this number of different words on, units grow with its cube root.
FEW_WORDS = 1 << 20


@dataclass(frozen=True)
class Shape:
    """Size of the model for a small vocabulary."""

    frequent: int = 96  # words with a unit of their own
    shared: int = 32  # units of all other words
    reach: int = 2  # words seen on each side
    width: int = 12  # numbers per unit
    hidden: int = 24
    rounds: int = 3
    rate: float = 0.05

    @property
    def units(self) -> int:
        return self.frequent + self.shared

    def grown(self, vocabulary: int) -> Shape:
        """The shape for so many different words."""
        times = max(1.0, (vocabulary / FEW_WORDS) ** (1 / 3))
        return replace(self, frequent=round(self.frequent * times), shared=round(self.shared * times))

    def sizes(self) -> list[tuple[int, int]]:
        inputs = 2 * self.reach * self.width
        return [(self.units + 1, self.width), (inputs + 1, self.hidden), (self.hidden + 1, self.units)]


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n`` for every different word of all documents, counted over whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", 16 << 20):
                table = split_words(part.column("text"))
                counts = np.bincount(table.codes, minlength=len(table.vocabulary))
                seen = pa.array(counts > 0)
                yield pa.record_batch([table.vocabulary.filter(seen).cast(pa.string()), pa.array(counts).filter(seen)], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """Units of all words, and the counts of units and of the most frequent words."""

    shape: Shape
    words: pa.Array  # by falling count; the first ones are units of their own
    counts: np.ndarray
    totals: np.ndarray | None = None  # occurrences of each unit's words

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's unit and its place in ``words``, -1 for the others."""
        places = pc.fill_null(pc.index_in(vocabulary, self.words.cast(vocabulary.type)), -1).to_numpy(zero_copy_only=False)
        units, rest = places.astype(np.int64), np.flatnonzero((places < 0) | (places >= self.shape.frequent))
        hashes = word_hashes(vocabulary.take(pa.array(rest)))
        units[rest] = self.shape.frequent + (hashes % np.uint64(self.shape.shared)).astype(np.int64)
        return units, places

    def units(self, table: WordTable) -> np.ndarray:
        return self.look_up(table.vocabulary)[0][table.codes]

    def known_logs(self, units: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of each word within its unit; for words not in ``words`` still without their own count."""
        own = np.append(self.counts, 1)[places]
        return np.log(own) - np.log(self.totals[units])


def build_lexicon(counts: DataFrame, shape: Shape, held: int) -> Lexicon:
    """Lexicon of counted words with at most ``held`` words at hand."""
    level = F.floor(F.log2("n") * 16)
    levels = sorted(((r["level"], r["words"]) for r in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect()), reverse=True)
    sizes = np.cumsum([words for _, words in levels])
    least = [at for (at, _), size in zip(levels, sizes) if size <= held]
    top = counts.where(level >= least[-1]).toArrow() if least else pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
    top = top.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    words = pa.concat_arrays([pa.array([], pa.string()), *(c.cast(pa.string()) for c in top["word"].chunks)])
    lexicon = Lexicon(shape.grown(int(sizes[-1]) if levels else 0), words, top["n"].to_numpy())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(lexicon.shape.units)
        for batch in batches:
            totals += np.bincount(lexicon.look_up(batch.column("word"))[0], batch.column("n").to_numpy(), len(totals))
        yield pa.record_batch([pa.array(np.arange(len(totals))), pa.array(totals.astype(np.int64))], ["unit", "n"])

    totals = np.zeros(lexicon.shape.units)
    for r in counts.mapInArrow(add_up, "unit long, n long").groupBy("unit").agg(F.sum("n").alias("n")).collect():
        totals[r["unit"]] = r["n"]
    return replace(lexicon, totals=totals)


def _contexts(units: np.ndarray, starts: np.ndarray, shape: Shape) -> np.ndarray:
    """Units around every word; beyond a text's ends stands a unit of its own."""
    counts = np.diff(starts)
    begin, end, at = np.repeat(starts[:-1], counts), np.repeat(starts[1:], counts), np.arange(len(units))
    columns = []
    for step in [*range(-shape.reach, 0), *range(1, shape.reach + 1)]:
        other = at + step
        inside = (other >= begin) & (other < end)
        columns.append(np.where(inside, units[np.where(inside, other, 0)], shape.units))
    return np.stack(columns, axis=1)


class Network:
    """One hidden layer over the embedded context, a softmax over all units."""

    def __init__(self, shape: Shape, values: np.ndarray | None = None) -> None:
        self.shape, ends = shape, np.cumsum([a * b for a, b in shape.sizes()])
        if values is None:
            values = np.random.default_rng(0).normal(0, 0.1, ends[-1])
        self.values = np.array(values, np.float32)
        self.embed, self.first, self.last = (part.reshape(size) for part, size in zip(np.split(self.values, ends[:-1]), shape.sizes()))

    def _forward(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen = self.embed.take(context, axis=0).reshape(len(context), -1)
        hidden = seen @ self.first[:-1]
        hidden += self.first[-1]
        np.tanh(hidden, out=hidden)
        scores = hidden @ self.last[:-1]
        scores += self.last[-1]
        scores -= scores.max(axis=1, keepdims=True)
        return seen, hidden, scores

    def log_probabilities(self, context: np.ndarray, units: np.ndarray) -> np.ndarray:
        _, _, scores = self._forward(context)
        own = scores[np.arange(len(units)), units]
        return own - np.log(np.exp(scores, out=scores).sum(axis=1))

    def train(self, context: np.ndarray, units: np.ndarray, squares: np.ndarray) -> None:
        """One Adagrad step towards the units behind the masks."""
        seen, hidden, wrong = self._forward(context)
        np.exp(wrong, out=wrong)
        wrong /= wrong.sum(axis=1, keepdims=True) * len(units)
        wrong[np.arange(len(units)), units] -= 1 / len(units)
        back = (wrong @ self.last[:-1].T) * (1 - hidden**2)
        to_seen = (back @ self.first[:-1].T).reshape(-1, self.shape.width)
        places = context.ravel()
        embed = np.stack([np.bincount(places, column, self.shape.units + 1) for column in to_seen.T], axis=1)
        parts = [embed, seen.T @ back, back.sum(axis=0), hidden.T @ wrong, wrong.sum(axis=0)]
        gradient = np.concatenate([p.ravel() for p in parts]).astype(np.float32)
        squares += gradient**2
        self.values -= self.shape.rate * gradient / (np.sqrt(squares) + 1e-6)


def train_network(documents: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Parameters trained on all documents; an empty corpus leaves the first ones."""
    shape = lexicon.shape
    values = Network(shape).values

    def learn(start: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network, squares, seen = Network(shape, start), np.zeros(len(start), np.float32), 0
            for batch in batches:
                for part in byte_slices(batch, "text"):
                    table = split_words(part.column("text"))
                    units = lexicon.units(table)
                    context = _contexts(units, table.starts, shape)
                    for i in range(0, len(units), STEP):
                        network.train(context[i : i + STEP], units[i : i + STEP], squares)
                    seen += len(units)
            if seen:
                yield pa.record_batch([pa.array(np.arange(len(start))), pa.array(network.values.astype(np.float64) * seen), pa.array(np.full(len(start), float(seen)))], ["place", "value", "seen"])

        return run

    for turn in range(shape.rounds):
        own = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(shape.rounds)) == turn).select("text")
        trained = own.mapInArrow(learn(values), "place long, value double, seen double")
        # Added up by place on the executors: one row per parameter comes back.
        rows = trained.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).collect()
        if rows:
            values = np.zeros(len(values), np.float32)
            values[[r["place"] for r in rows]] = [r["value"] for r in rows]
    return values


def score_documents(documents: DataFrame, shape: Shape = Shape(), held: int = HELD) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` of every document.

    The model is trained on the same documents.  A text without words scores 0
    and has no mean.  Repeated rows each get a row.  ``held`` changes only where
    word counts are looked up.
    """
    counts = stored(count_words(documents), "word-counts")
    lexicon = build_lexicon(counts, shape, held)
    shape, values = lexicon.shape, train_network(documents, lexicon)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, columns = Network(shape, values), ["row", "doc_id", "word", "n", "score"]
        network.last[-1, lexicon.totals == 0] = -1e9  # units without words get no probability
        for batch in batches:
            for part in byte_slices(batch, "text"):
                table = split_words(part.column("text"))
                found, places = lexicon.look_up(table.vocabulary)
                units, within = found[table.codes], lexicon.known_logs(found, places)[table.codes]
                context = _contexts(units, table.starts, shape)
                logs = [network.log_probabilities(context[i : i + STEP], units[i : i + STEP]) for i in range(0, len(units), STEP)]
                sums = np.concatenate([[0.0], np.cumsum(np.concatenate([np.zeros(0), *logs]) + within, dtype=np.float64)])
                total, rows = sums[table.starts[1:]] - sums[table.starts[:-1]], part.column("row")
                # No word begins with a blank, so a text's own row meets no count.
                key = pc.binary_join_element_wise("", rows.cast(pa.string()), " ")
                yield pa.record_batch([rows, part.column("doc_id"), key, pa.array(table.counts), pa.array(total)], columns)
                rare = (places < 0)[table.codes]
                pairs, n = np.unique(table.owners[rare] * len(places) + table.codes[rare], return_counts=True)
                if len(pairs):
                    owners, codes = np.divmod(pairs, len(places))
                    words = table.vocabulary.take(pa.array(codes)).cast(pa.string())
                    yield pa.record_batch([rows.take(pa.array(owners)), pa.nulls(len(n), pa.int64()), words, pa.array(n), pa.nulls(len(n), pa.float64())], columns)

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    pieces = numbered.mapInArrow(score, "row long, doc_id long, word string, n long, score double")
    seen = counts.select(F.col("word").alias("counted"), F.log("n").alias("log_count"))
    return (
        pieces.join(seen, spread_key("word") == spread_key("counted"), "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum(F.when(F.col("score").isNotNull(), F.col("n"))).alias("n_words"),
            F.sum(F.coalesce("score", F.col("n") * F.col("log_count"))).alias("log_likelihood"),
        )
        .select("doc_id", "n_words", "log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("mean_log_likelihood"))
    )
