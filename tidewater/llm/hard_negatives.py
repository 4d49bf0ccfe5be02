"""Hard negatives of anchor vectors, found exactly in a multiway hyperplane tree.

Every node of the tree has a few split points, and a vector belongs below the
nearest one.  A split point also keeps the range of its distances to the vectors
below each of its siblings.  A search wants the vectors whose inner product with
an anchor lies in a window.  Seen from the anchor these lie in an annulus, so a
subtree is left out when its range from some split point misses that annulus.
What remains is compared vector by vector.

Distances stand for inner products because every vector gets one more coordinate
that brings it to the greatest length in the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

# Split points of a node, and the rows whose sample shapes the tree.
SPLIT_POINTS = 4
SAMPLE_ROWS = 4096
# A node of at most so many sampled rows is a leaf.
LEAF_SAMPLE = 512
# Rows and anchors compared at a time; larger leaves are dealt into several tiles.
TILE_ROWS, TILE_ANCHORS = 8192, 512
NONE = np.iinfo(np.int64).min
LARGEST = np.iinfo(np.int64).max

ROWS = "number long, id long, label long, anchor boolean, vector array<int>"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more coordinate that brings them to ``length``."""
    vectors = vectors.astype(float)
    return np.column_stack([vectors, np.sqrt(np.maximum(length**2 - (vectors * vectors).sum(1), 0))])


@dataclass
class Tree:
    """``children[node][i]`` is the node below split point i, or ``-1 - leaf``.

    ``low`` and ``high`` at [node, i, j] bound the distances from split point i
    to the vectors below j.
    """

    points: np.ndarray
    children: np.ndarray
    leaves: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, split_points: int = SPLIT_POINTS, leaf_sample: int = LEAF_SAMPLE) -> Tree:
        points, children, leaves = [], [], 0
        waiting = [(np.arange(len(sample)), None)]  # rows, and the place that names their node
        while waiting:
            rows, place = waiting.pop()
            chosen, gaps = [rows[0]] if len(rows) else [], np.zeros(0)
            for _ in range(split_points if len(rows) > leaf_sample else 0):  # each time the row farthest from those chosen
                gaps = distances(sample[rows], sample[chosen])
                chosen.append(rows[gaps.min(1).argmax()])
            chosen = chosen[1:]
            if len({tuple(p) for p in sample[chosen].tolist()}) < 2:
                name, leaves = -1 - leaves, leaves + 1
            else:
                name = len(points)
                points.append(sample[chosen])
                children.append([0] * split_points)
                nearest = distances(sample[rows], sample[chosen]).argmin(1)
                waiting += [(rows[nearest == i], (name, i)) for i in range(split_points)]
            if place:
                children[place[0]][place[1]] = name
        shape = (len(points), split_points, split_points)
        return cls(np.array(points), np.array(children, int), leaves, np.full(shape, np.inf), np.full(shape, -np.inf))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector.  Ranges are widened to take the vectors in."""
        leaf = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))] if len(self.points) else []
        while waiting:
            node, rows = waiting.pop()
            gaps = distances(vectors[rows], self.points[node])
            nearest = gaps.argmin(1)
            for j in np.unique(nearest):
                below, child = nearest == j, self.children[node][j]
                self.low[node, :, j] = np.minimum(self.low[node, :, j], gaps[below].min(0))
                self.high[node, :, j] = np.maximum(self.high[node, :, j], gaps[below].max(0))
                if child < 0:
                    leaf[rows[below]] = -1 - child
                else:
                    waiting.append((child, rows[below]))
        return leaf

    def reached(self, centers: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Which leaves (columns) can hold vectors between ``near`` and ``far`` from each center (rows)."""
        found = np.zeros((len(centers), self.leaves), bool)
        if not len(self.points):
            found[:] = True
            return found
        waiting = [(0, np.arange(len(centers)))]
        while waiting:
            node, rows = waiting.pop()
            gaps = distances(centers[rows], self.points[node])
            slack = 1e-6 * (1 + gaps)  # rounding
            least = np.maximum(gaps - far[rows, None], near[rows, None] - gaps) - slack
            most = gaps + far[rows, None] + slack
            for j, child in enumerate(self.children[node]):
                meets = ((self.high[node, :, j] >= least) & (self.low[node, :, j] <= most)).all(1)
                if child < 0:
                    found[rows[meets], -1 - child] = True
                elif meets.any():
                    waiting.append((child, rows[meets]))
        return found


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def _offsets(column: pa.Array) -> pa.Array:
    """Offsets of the lists into the column's flat values, from 0."""
    return pa.array(column.offsets.to_numpy() - column.offsets[0].as_py())


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers, through doubles where these are exact too."""
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if top < 2**53 else a @ b.T


def fitting_scores(number: pa.Array, label: pa.Array, vectors: np.ndarray, rows: dict[str, np.ndarray], same: bool) -> np.ndarray:
    """Scores of ``rows`` (columns) for each anchor, ``NONE`` for the anchor itself and labels not wanted."""
    scores = inner_products(vectors, rows["vector"])
    wanted = (label.to_numpy()[:, None] == rows["label"]) == same
    scores[~wanted | (number.to_numpy()[:, None] == rows["number"])] = NONE
    return scores


def best_in_windows(scores: np.ndarray, ids: np.ndarray, low: pa.Array, high: pa.Array, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The ``k`` highest scores of each row inside each of its windows, ties to the smaller id.

    Gives one set of arrays for each place in the lists of bounds: row, column,
    rank from 0, and where the row's bounds lie in the flat lists.
    """
    starts, ends = low.offsets.to_numpy()[:-1], low.offsets.to_numpy()[1:]
    least, most = low.values.to_numpy(), high.values.to_numpy()
    for w in range(int((ends - starts).max(initial=0))):
        rows = np.flatnonzero(ends - starts > w)
        at = starts[rows] + w
        own = scores[rows]
        own[(own < least[at, None]) | (own > most[at, None])] = NONE
        kth = np.partition(own, -k, axis=1)[:, -k] if own.shape[1] > k else np.full(len(own), NONE)
        row, column = np.nonzero((own >= kth[:, None]) & (own != NONE))
        order = np.lexsort((ids[column], -own[row, column], row))
        row, column = row[order], column[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < k
        yield rows[row[best]], column[best], rank[best], at[row[best]]


@dataclass
class Index:
    """The tree with its ranges, the sample it was grown from and the tiles of each leaf."""

    tree: Tree
    length: float
    width: int
    sample: dict[str, np.ndarray]
    tiles: np.ndarray
    anchors: int

    def place_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add ``leaf`` and ``tile`` to the rows."""
        for batch in batches:
            leaf = self.tree.leaf_of(lifted(_matrix(batch.column("vector"), self.width), self.length))
            tile = batch.column("number").to_numpy() % self.tiles[leaf]
            yield pa.record_batch([*batch.columns, pa.array(leaf), pa.array(tile)], [*batch.schema.names, "leaf", "tile"])

    def place_searches(self, batches: Iterator[pa.RecordBatch], same: bool, k: int) -> Iterator[pa.RecordBatch]:
        """Narrow each window by the sample and add the leaves that the anchor must look into."""
        for batch in batches:
            number, label, vector, low, high = (batch.column(c) for c in ("number", "label", "vector", "low", "high"))
            vectors, least, most = _matrix(vector, self.width), low.flatten().to_numpy().copy(), high.flatten().to_numpy()
            low, high = (pa.ListArray.from_arrays(_offsets(c), c.flatten()) for c in (low, high))
            scores = fitting_scores(number, label, vectors, self.sample, same)
            for row, column, rank, at in best_in_windows(scores, self.sample["id"], low, high, k):
                known = rank == k - 1  # k rows are known to score as much
                least[at[known]] = scores[row[known], column[known]]
            owner = np.repeat(np.arange(len(vectors)), np.diff(low.offsets.to_numpy()))
            centers = np.column_stack([vectors.astype(float), np.zeros(len(vectors))])[owner]
            squares = (centers * centers).sum(1) + self.length**2
            near, far = (np.sqrt(np.maximum(squares - 2 * bound.astype(float), 0)) for bound in (most, least))
            window, leaf = np.nonzero(self.tree.reached(centers, near, far) & (self.tiles > 0))
            row, leaf = np.unique(np.column_stack([owner[window], leaf]), axis=0).T
            leaves = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(vectors) + 1)).astype(np.int32), pa.array(leaf))
            columns = [number, label, vector, pa.ListArray.from_arrays(low.offsets, pa.array(least)), high, leaves]
            yield pa.record_batch(columns, ["number", "label", "vector", "low", "high", "leaves"])


def build_index(rows: DataFrame) -> Index | None:
    """Grow the tree from a sample of ``SAMPLE_ROWS`` rows and measure its ranges over all rows."""
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    length, width, anchors = rows.agg(F.sqrt(F.max(norm)), F.max(F.size("vector")), F.count_if("anchor")).first()
    if not anchors:
        return None
    taken = rows.orderBy(F.xxhash64("number")).limit(SAMPLE_ROWS).toArrow().combine_chunks()
    sample = {c: taken.column(c).combine_chunks().to_numpy(zero_copy_only=False) for c in ("number", "id", "label")}
    sample["vector"] = _matrix(taken.column("vector").combine_chunks(), width)
    tree = Tree.grow(lifted(sample["vector"], length))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tree.leaves, np.int64)
        for batch in batches:
            counts += np.bincount(tree.leaf_of(lifted(_matrix(batch.column("vector"), width), length)), minlength=tree.leaves)
        low, high = tree.low.ravel(), tree.high.ravel()
        n = len(low) + len(counts)
        columns = [np.arange(n), np.append(low, counts * 0.0), np.append(high, counts * 0.0), np.append(np.zeros(len(low), np.int64), counts)]
        yield pa.record_batch([pa.array(c) for c in columns], ["slot", "low", "high", "rows"])

    parts = rows.select("vector").mapInArrow(measure, "slot long, low double, high double, rows long")
    # As many rows as the tree has ranges and leaves, whatever the table's size.
    whole = parts.groupBy("slot").agg(F.min("low"), F.max("high"), F.sum("rows")).orderBy("slot").toPandas().to_numpy()
    ranges = tree.low.size
    tree.low, tree.high = whole[:ranges, 1].reshape(tree.low.shape), whole[:ranges, 2].reshape(tree.low.shape)
    return Index(tree, length, width, sample, -(-whole[ranges:, 3].astype(np.int64) // TILE_ROWS), anchors)


def search(index: Index, rows: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` rows that score highest inside each window of each anchor: ``number, window, rank, id, score``.

    ``anchors`` has ``number, label, vector`` and the windows' bounds, ``low`` and
    ``high``.  ``same`` wants rows of the anchor's label, else of other labels.
    Each tile of a leaf meets the anchors that reach the leaf, group by group.
    """
    fields = "number long, label long, vector array<int>, low array<long>, high array<long>"
    placed = rows.mapInArrow(index.place_rows, f"{ROWS}, leaf long, tile long")
    tiles = placed.groupBy("leaf", "tile").agg(F.collect_list(F.struct("number", "id", "label", "vector")).alias("rows"))
    wanted = anchors.select("number", "label", "vector", "low", "high").mapInArrow(
        lambda batches: index.place_searches(batches, same, k), f"{fields}, leaves array<long>"
    )
    tiles_of = F.element_at(F.array(*[F.lit(n) for n in index.tiles.tolist()]), (F.col("leaf") + 1).cast("int"))
    spread = wanted.withColumn("leaf", F.explode("leaves")).withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), tiles_of - 1)))
    groups = (
        spread.repartition("leaf", "tile")
        .groupBy("leaf", "tile", F.pmod(F.xxhash64("number"), F.lit(-(-index.anchors // TILE_ANCHORS))).alias("group"))
        .agg(F.collect_list(F.struct("number", "label", "vector", "low", "high")).alias("anchors"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own, tile = (pa.RecordBatch.from_struct_array(batch.column(c).slice(i, 1).flatten()) for c in ("anchors", "rows"))
                known = {c: tile.column(c).to_numpy() for c in ("number", "id", "label")} | {"vector": _matrix(tile.column("vector"), index.width)}
                number = own.column("number").to_numpy()
                scores = fitting_scores(own.column("number"), own.column("label"), _matrix(own.column("vector"), index.width), known, same)
                low, high = (pa.ListArray.from_arrays(_offsets(own.column(c)), own.column(c).flatten()) for c in ("low", "high"))
                for window, (row, column, _, _) in enumerate(best_in_windows(scores, known["id"], low, high, k), 1):
                    columns = [number[row], np.full(len(row), window, np.int32), known["id"][column], scores[row, column]]
                    yield pa.record_batch([pa.array(c) for c in columns], ["number", "window", "id", "score"])

    found = groups.join(tiles, ["leaf", "tile"]).select("anchors", "rows").mapInArrow(compare, "number long, window int, id long, score long")
    order = Window.partitionBy("number", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and positive, the best ``negatives`` whose score lies between two percentages of the positive's.

    ``vectors`` has ``id, label`` and ``vector`` (whole numbers that fit 32 bits;
    a score must fit 64).  ``anchor`` says which rows are anchors.  The score of a
    row is its inner product with the anchor, ties go to the smaller id.  An
    anchor's positives are its ``positives`` best other rows of the same label.

    Rows without an id, label or vector take no part.  A shorter vector counts as
    filled up with zeros.  A repeated row is another row with the same values.
    """
    spark = vectors.sparkSession
    kept = vectors.select(
        F.monotonically_increasing_id().alias("number"), F.col("id").cast("long"), F.col("label").cast("long"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col("vector").cast("array<int>").alias("vector"),
    ).dropna(subset=["id", "label", "vector"])
    rows = stored(kept, "vectors")
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        rows = rows.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0), longest)), 1, longest))
    index = build_index(rows)
    if index is None:
        return spark.createDataFrame([], RESULT)
    anchors = rows.where("anchor")
    everything = anchors.withColumns({"low": F.array(F.lit(NONE + 1)), "high": F.array(F.lit(LARGEST))})
    near = stored(search(index, rows, everything, True, positives), "positives").select(
        "number", F.col("rank").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # Whole bounds of least * positive <= 100 * score <= most * positive.
    windows = near.select(
        "number", "window",
        F.expr(f"-((-positive_score * {least} - pmod(-positive_score * {least}, 100)) div 100)").alias("low"),
        F.expr(f"(positive_score * {most} - pmod(positive_score * {most}, 100)) div 100").alias("high"),
    )
    bounds = windows.groupBy("number").agg(F.sort_array(F.collect_list(F.struct("window", "low", "high"))).alias("windows"))
    narrowed = anchors.join(bounds, "number").select("*", "windows.low", "windows.high")
    found = search(index, rows, narrowed, False, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    named = near.join(anchors.select("number", F.col("id").alias("anchor_id")), "number")
    return found.join(named, ["number", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
