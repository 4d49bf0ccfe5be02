"""Similarity join of documents on word shingles, by prefixes under several token orders.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  A set may lack only a few of a partner's tokens, so under any order
of all tokens the two share one among their first few.  The join keeps to that:

1. Documents with equal sets become one.  On a fixed share of the hash space,
   documents with more tokens of their own than any link allows drop out.
2. Under the first order, rarest token first, documents that share a prefix
   token hang on the token's document with the fewest rarer ones; what hangs
   together forms a group that no link leaves.
3. Groups are cut by size and into blocks, so that a pair of blocks fits a task.
   There, candidates must share prefix tokens under two further orders too
   before whole sets are compared.  Documents already connected are not
   compared again, so a large group yields a tree of links, not all its pairs.

The filters lose no link between different texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components, spread_key
from tidewater.llm.shingles import set_digests, shingle_sets
from tidewater.llm.storage import stored
from tidewater.llm.words import byte_slices, mix64

# Sets of up to so many tokens show all of them to the candidate search, larger ones a fixed share.
SHORT = 200
# Documents in a block; a task compares two blocks at a time.
BLOCK = 256
# Bits of the filter that says which texts are needed again: 1 MB at any size of the input.
FILTER_BITS = 1 << 23
BITS_PER_ROW = 32768  # of Spark's bitmap aggregates


def _lists(starts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.view(np.int64)))


def _sampled(hashes, share: float):
    """Whether a signed hash lies in the first ``share`` of the hash space."""
    return hashes < int(-(2**63) + share * 2**64)


def _missing(size: Column, percent: int) -> Column:
    """How many tokens of a set of this size a linked partner may lack."""
    return F.floor(size * (100 - percent) / 100)


def sketch_documents(documents: DataFrame, words: int, share: float) -> DataFrame:
    """Size, 128-bit digest and the sampled tokens of every document's shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                high, low = set_digests(sets)
                chosen = _sampled(sets.hashes.view(np.int64), share)
                starts = np.concatenate([[0], np.cumsum(chosen)])[sets.starts]
                columns = [part.column("doc_id"), pa.array(sets.counts), pa.array(high), pa.array(low), _lists(starts, sets.hashes[chosen])]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "high", "low", "sample"])

    schema = "doc_id long, n_shingles long, high long, low long, sample array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def possible_links(sketches: DataFrame, percent: int) -> DataFrame:
    """Ids of documents that do not have too many tokens of their own to link with any other."""
    tokens = sketches.select("doc_id", F.explode("sample").alias("token"))
    own = (
        tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("owner"))
        .where("n = 1").groupBy("owner").agg(F.count(F.lit(1)).alias("own"))
    )
    sizes = sketches.where("n_shingles > 0").select("doc_id", "n_shingles")
    return sizes.join(own, F.col("doc_id") == F.col("owner"), "left").where(
        F.coalesce("own", F.lit(0)) <= _missing(F.col("n_shingles"), percent)
    ).select("doc_id")


def _cell(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS))


def id_filter(ids: DataFrame) -> np.ndarray:
    """Bits marking the cells of all ids; other ids may share a cell."""
    at = _cell(F.col("doc_id")) + 1  # Spark counts positions from 1
    rows = ids.groupBy(F.bitmap_bucket_number(at).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect()
    marked = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in rows:  # at most FILTER_BITS / BITS_PER_ROW rows
        begin = (r["row"] - 1) * BITS_PER_ROW // 8
        marked[begin : begin + BITS_PER_ROW // 8] = np.frombuffer(r["bits"], np.uint8)
    return marked


def chosen_sets(documents: DataFrame, words: int, marked: np.ndarray) -> DataFrame:
    """Whole shingle sets of the documents whose ids the filter marks, each with a number of its own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            needed = batch.filter(pa.array((marked[cells >> 3] >> (cells & 7) & 1).astype(bool)))
            for part in byte_slices(needed, "text"):
                sets = shingle_sets(part.column("text"), words)
                columns = [part.column("row"), part.column("doc_id"), pa.array(sets.counts), _lists(sets.starts, sets.hashes)]
                yield pa.record_batch(columns, ["row", "doc_id", "size", "tokens"])

    located = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text", _cell(F.col("doc_id")).alias("cell")
    )
    return located.mapInArrow(read, "row long, doc_id long, size long, tokens array<long>")


def search_tokens(sets: DataFrame, percent: int, share: float) -> DataFrame:
    """``row, size, token``: what the candidate search sees of every set.

    A sample could miss all that two short sets share, so these show every token.
    Sets near the limit appear both ways, marked apart, so that both ends of a
    link always meet in one of them.
    """

    def seen(tokens: Column, whole: bool) -> Column:
        return F.transform(tokens, lambda t: F.struct(F.lit(whole).alias("whole"), t.alias("hash")))

    every = F.when(F.col("size") * percent <= SHORT * 100, seen(F.col("tokens"), True))
    some = F.when(F.col("size") > SHORT, seen(F.filter("tokens", lambda t: _sampled(t, share)), False))
    none = F.array().cast("array<struct<whole:boolean,hash:bigint>>")
    return sets.select("row", "size", F.explode(F.concat(F.coalesce(every, none), F.coalesce(some, none))).alias("token"))


def candidate_groups(sets: DataFrame, percent: int, share: float) -> DataFrame:
    """``row, candidates``: groups that hold both ends of every link, from the rarest-first order."""
    tokens = search_tokens(sets, percent, share)
    counts = tokens.groupBy(F.col("token").alias("counted")).agg(F.count(F.lit(1)).alias("n"))
    rarest = Window.partitionBy("row", "token.whole").orderBy("n", "token")
    prefixes = stored(
        tokens.join(counts, spread_key("token") == spread_key("counted"))
        .withColumn("place", F.row_number().over(rarest) - 1)
        .where((F.col("n") > 1) & (F.col("place") <= _missing(F.col("size"), percent)))
        .select("row", "size", "token", "place"),
        "prefixes",
    )
    hubs = prefixes.groupBy(F.col("token").alias("shared")).agg(F.min(F.struct("place", "row")).alias("hub"))
    # Tokens before the first shared one are missing on the other side; a link allows so many in both together.
    edges = prefixes.join(hubs, spread_key("token") == spread_key("shared")).where(
        F.col("place") + F.col("hub.place") <= F.col("size") * (100 - percent) / percent
    ).select("row", F.col("hub.row").alias("hub_row"))
    nodes = connected_components(edges)
    roots = nodes.select("component").distinct().select(F.col("component").alias("node"), "component")
    return nodes.union(roots).select(F.col("node").alias("row"), F.col("component").alias("candidates"))


def block_pairs(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Sets dealt to pairs of blocks: every two of a group that are close enough in size meet once or more."""
    step = math.log(100 / percent) * (1 + 1e-9)  # linked sizes lie in one band or in neighbours
    band = F.floor(F.log("size") / F.lit(step)).cast("int")
    members = groups.withColumnRenamed("row", "member")
    dealt = sets.join(members, F.col("row") == F.col("member")).select("row", "size", "candidates", band.alias("own"))
    dealt = dealt.withColumn("band", F.explode(F.array("own", F.col("own") + 1)))
    counts = dealt.groupBy(F.col("candidates").alias("c"), F.col("band").alias("b")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    same = spread_key(F.struct("candidates", "band")) == spread_key(F.struct("c", "b"))
    placed = dealt.join(counts, same).withColumn("block", F.pmod(F.xxhash64("row"), blocks))
    paired = placed.select(
        F.col("row").alias("member"), "candidates", "band", "block", (F.col("own") == F.col("band")).alias("upper"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"),
    )
    pair = F.xxhash64("candidates", "band", F.least("block", "other"), F.greatest("block", "other"))
    plan = paired.select("member", pair.alias("pair"), "block", "upper")
    return sets.join(plan, F.col("row") == F.col("member")).select("pair", "doc_id", "size", "tokens", "block", "upper")


def _prefixes(owner: np.ndarray, token: np.ndarray, rank: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first ``lengths[i]`` tokens of each set i under the order ``rank``."""
    order = np.lexsort((rank[token], owner))
    starts = np.searchsorted(owner, np.arange(len(lengths)))
    first = np.arange(len(owner)) - starts[owner] < lengths[owner]
    return owner[order][first], token[order][first]


def link_block_pair(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect what is similar among the sets of two blocks (or one)."""
    ids, size = table.column("doc_id").to_numpy(), table.column("size").to_numpy()
    block, upper = table.column("block").to_numpy(), table.column("upper").to_numpy(zero_copy_only=False)
    lists = table.column("tokens").combine_chunks()
    owner = np.repeat(np.arange(len(ids)), size)
    values, token = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    frequency = np.bincount(token, minlength=len(values))
    orders = [np.lexsort((values, frequency)), np.arange(len(values)), np.argsort(mix64(values.view(np.uint64)))]
    prefixes = []
    for order in orders:
        rank = np.empty(len(values), np.int64)
        rank[order] = np.arange(len(values))
        prefixes.append(_prefixes(owner, token, rank, size * (100 - percent) // 100 + 1))
    starts = np.concatenate([[0], np.cumsum(size)])
    two_blocks, label, links = len(np.unique(block)) > 1, np.arange(len(ids)), []
    for x in range(len(ids) - 1):
        near = np.arange(len(ids)) > x
        near &= (label != label[x]) & (upper | upper[x]) & (np.minimum(size, size[x]) * 100 >= np.maximum(size, size[x]) * percent)
        if two_blocks:
            near &= block != block[x]
        for owners, tokens in prefixes:
            if not near.any():
                break
            begin, end = np.searchsorted(owners, [x, x + 1])
            own = np.zeros(len(values), bool)
            own[tokens[begin:end]] = True
            near &= np.bincount(owners[own[tokens]], minlength=len(ids)) > 0
        others = np.flatnonzero(near)
        if not len(others):
            continue
        own = np.zeros(len(values), bool)
        own[token[starts[x] : starts[x + 1]]] = True
        if len(others) * 4 > len(ids):
            common = np.bincount(owner[own[token]], minlength=len(ids))[others]
        else:
            common = np.array([own[token[starts[y] : starts[y + 1]]].sum() for y in others])
        for y in others[common * 100 >= (size[others] + size[x] - common) * percent]:
            if label[y] != label[x]:
                label[label == label[y]] = label[x]
                links.append((ids[x], ids[y]))
    left, right = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents link at a Jaccard similarity of at least ``percent`` / 100 over
    their ``words``-word shingles; a component holds what links reach, and its
    id is its smallest document.  Null and empty texts have no shingles and link
    with nothing.  Equal texts share a component.  Rows that repeat an id and
    its text each get a row.
    """
    # Wide enough that an unrelated text shows more own tokens than a link allows.
    share = min(1.0, (100 - percent) / 100 + 0.1)
    sketches = stored(sketch_documents(documents, words, share), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("first")).withColumnsRenamed({"high": "h", "low": "l"})
    members = stored(
        sketches.select("doc_id", "n_shingles", "high", "low")
        .join(classes, spread_key(F.struct("high", "low")) == spread_key(F.struct("h", "l")), "left")
        .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")),
        "members",
    )
    firsts = members.where("doc_id = first").select(F.col("doc_id").alias("kept")).distinct()
    needed = possible_links(sketches, percent).join(firsts, F.col("doc_id") == F.col("kept"), "left_semi")
    sets = stored(chosen_sets(documents, words, id_filter(needed)), "sets")
    pairs = block_pairs(sets, stored(candidate_groups(sets, percent, share), "candidates"), percent)
    links = pairs.repartitionByRange("pair").groupBy("pair").applyInArrow(lambda t: link_block_pair(t, percent), "a long, b long")
    found = connected_components(links)
    return members.join(found, spread_key("first") == spread_key("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )


def keep_one_of_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are similar to one with a smaller id.

    Null and empty texts are similar to none, and rows that repeat an id share
    its verdict, so all of these stay.
    """
    similar = similar_documents(documents, words, percent).where("component_id != doc_id").select(F.col("doc_id").alias("dropped"))
    return documents.join(similar, documents["doc_id"] == similar["dropped"], "left_anti")
