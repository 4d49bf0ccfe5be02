"""Exact duplicates by 128-bit content hash, with the bytes compared inside each hash group.

Copies meet map-side first, so a text repeated in a third of all rows sends one
row per task.  Texts that share a hash but differ in a byte stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_hash(text: Column) -> Column:
    """128 bits of the text's UTF-8 bytes, as hex."""
    return F.md5(text.cast("binary"))


def exact_groups(
    df: DataFrame, id_column: str, text_column: str, keep_largest: bool = False,
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per document with its group of equal texts.

    Columns: the id, ``keep_id`` (the smallest id of the group, or the largest),
    ``group_size``, ``kept`` and ``text_sha256``.  A null text counts as empty.
    Rows that repeat an id and its text are all counted and share one verdict.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = df.select(F.col(id_column).alias("doc"), text.alias("content"))
    keeper = F.max("doc") if keep_largest else F.min("doc")
    # Grouping by the text itself compares bytes; the hash in front keeps most comparisons to 32 characters.
    groups = (
        docs.groupBy(hashed(F.col("content")).alias("hash"), "content")
        .agg(keeper.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.concat("hash", F.sha2("content", 256)).alias("group"), "keep_id", "group_size")
    )
    sha = F.sha2("content", 256)
    keyed = docs.select("doc", sha.alias("text_sha256"), F.concat(hashed(F.col("content")), sha).alias("group"))
    return keyed.join(groups, "group").select(
        F.col("doc").alias(id_column), "keep_id", "group_size",
        F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def drop_exact_copies(df: DataFrame, id_column: str, text_column: str, keep_largest: bool = False) -> DataFrame:
    """One whole row for each different text: that with the smallest (or largest) id.

    A null text counts as empty, so one row without text stays.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    whole = F.struct(F.col(id_column).alias("id"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("whole"))
    best = F.max(whole) if keep_largest else F.min(whole)
    return df.groupBy(content_hash(text).alias("hash"), text.alias("content")).agg(best.alias("best")).select("best.whole.*")
