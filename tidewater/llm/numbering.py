"""Gapless numbers within keys, without bringing a whole key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash blocks into which the rows of each key are dealt.
BLOCKS = 1024


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: numbers 0, 1, 2, ... without gaps within each combination of ``keys``.

    Rows are numbered inside (key, hash block of ``order``); one count per
    block then says how many rows of the key come before it.  Rows alike in
    ``order`` get neighbouring numbers in any sequence.  ``df`` is read twice,
    the second time only for ``keys`` and ``order``.  Null keys form a key.
    """
    block, before = f"{name}__block", f"{name}__before"
    blocked = df.withColumn(block, F.pmod(F.xxhash64(*order), F.lit(BLOCKS)).cast("int"))
    within = Window.partitionBy(*keys, block).orderBy(*order)
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        blocked.groupBy(*keys, block)
        .agg(F.count(F.lit(1)).alias(before))
        .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
        .select(*[F.col(c).alias(f"{name}__{c}") for c in [*keys, block]], before)
    )
    match = F.lit(True)
    for c in [*keys, block]:
        match = match & F.col(c).eqNullSafe(F.col(f"{name}__{c}"))
    numbered = blocked.withColumn(name, F.row_number().over(within) - 1)
    return numbered.join(counts, match).select(*df.columns, (F.col(name) + F.col(before)).alias(name))
