"""Changes between successive versions of a result that has a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_changes(versions: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Withdrawn and added rows that lead from each version of a keyed result to the next.

    ``versions`` holds a key's row in each version in which it may have changed;
    between these it stays as it is.  A row that differs from the key's one before
    is withdrawn as it was (``is_add`` false) and added as it is.  Equal rows give
    nothing; null equals null.  Applying all changes up to a version gives it.
    """
    values = [c for c in versions.columns if c not in (*keys, version)]
    now = F.struct(*values)
    before = F.lag("_now").over(Window.partitionBy(*keys).orderBy(version))
    pairs = versions.select(*keys, version, now.alias("_now")).withColumn("_before", before)
    changed = pairs.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_now")))
    sides = F.array(*[F.struct(F.lit(is_add).alias("is_add"), F.col(side).alias("row")) for is_add, side in ((False, "_before"), (True, "_now"))])
    rows = changed.select(*keys, version, F.inline(F.filter(sides, lambda s: s["row"].isNotNull())))
    return rows.select(version, "is_add", *keys, *[F.col("row")[v].alias(v) for v in values])
