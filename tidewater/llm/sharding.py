"""Jump consistent hashing: stable keys to shards without a ring table.

A key walks through ever larger shard numbers; the last one below the shard
count is its shard.  The walk depends on the key alone, so appending a shard
moves a row only if its walk stops at the new number, which happens to one row
in (shards + 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.numbering import number_rows

# The walk's random numbers are the upper 31 bits of a hash, counted from 1.
SPAN = 2.0**31


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 .. shards - 1 of a key; a null key counts as a key of its own.

    Every jump lands on a higher number, so ``shards`` jumps always suffice.
    """
    start = F.struct(
        F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"), F.xxhash64(key).alias("state")
    )

    def jump(at: Column, _: Column) -> Column:
        state = F.xxhash64(at["state"])
        landing = F.floor((at["next"] + 1) * F.lit(SPAN) / (F.shiftrightunsigned(state, 33) + 1)).cast("long")
        moved = F.struct(at["next"].alias("shard"), landing.alias("next"), state.alias("state"))
        return F.when(at["next"] < shards, moved).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda at: at["shard"].cast("int"))


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard`` (the shard with one more).

    Only the key and ``shards`` decide the shard.  Repeated keys share a shard
    and get slots of their own.  An empty table stays empty.
    """
    placed = df.withColumns({"shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1)})
    return number_rows(placed, ["shard"], [key], "slot")


def document_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Shard, slot, size and checksum of every document; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    narrow = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(narrow, "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
