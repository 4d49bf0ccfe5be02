"""Top-k per key.

``row_number() <= k`` over a key is planned by Spark as a window group limit:
each map task keeps only its k best rows per key before the shuffle, so a hot
key sends k rows per task instead of all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The filler the top-2 table aggregate leaks when a key has a single value:
# the most negative finite double.
LOWEST_DOUBLE = -1.7976931348623157e308


def top_k_per_key(
    df: DataFrame, key: str = "id", value_col: str = "temperature", k: int = 2, out_col: str = "temp"
) -> DataFrame:
    """The ``k`` highest non-null, non-NaN values per key with ranks 1..k.

    Equal values take separate ranks.
    """
    v = F.col(value_col)
    kept = df.select(key, value_col).where(v.isNotNull() & ~F.isnan(v))
    w = Window.partitionBy(key).orderBy(v.desc())
    return (
        kept.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(key, F.col("rank").cast("int").alias("rank"), F.col(value_col).alias(out_col))
    )


def pad_ranks(top: DataFrame, key: str = "id", k: int = 2, filler: float = LOWEST_DOUBLE, out_col: str = "temp") -> DataFrame:
    """Give every key exactly ranks 1..k, filling the missing ones with ``filler``."""
    # At most k rows a key are left, so all of a key's ranks fit one array.
    ranks = top.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("rank", out_col))).alias("_ranks"))
    full = F.transform(F.sequence(F.lit(1), F.lit(k)), lambda r: F.struct(
        r.cast("int").alias("rank"), F.coalesce(F.get(F.col("_ranks")[out_col], r - 1), F.lit(filler)).alias(out_col)
    ))
    return ranks.select(key, F.inline(full))


def top_n(df: DataFrame, order_cols: list, n: int) -> DataFrame:
    """Global top ``n`` with a 1-based ``rank``; planned as a per-task top-n and one merge."""
    w = Window.orderBy(*order_cols)
    return df.orderBy(*order_cols).limit(n).withColumn("rank", F.row_number().over(w).cast("int"))
