"""Stateless routing: filters, tagged branches, side outputs, two-shape unions.

These are plain projections and filters, so the same function serves a batch
table and a stream, and Catalyst pushes the predicates into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def above(c: str, threshold: float) -> Column:
    """``c > threshold`` with JVM semantics: NaN and null are never above."""
    col = F.col(c)
    return F.coalesce((col > F.lit(threshold)) & ~F.isnan(col), F.lit(False))


def below(c: str, threshold: float) -> Column:
    """``c < threshold`` with JVM semantics: NaN and null are never below."""
    col = F.col(c)
    return F.coalesce((col < F.lit(threshold)) & ~F.isnan(col), F.lit(False))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    return df.where(F.col(column) == F.lit(value))


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix`` (``sensor_1`` keeps ``sensor_12``)."""
    return df.where(F.col(column).startswith(prefix))


def tag_by_threshold(
    df: DataFrame,
    column: str = "temperature",
    threshold: float = 30.0,
    high: str = "high",
    low: str = "low",
    tag_col: str = "tag",
) -> DataFrame:
    """Tag each row ``high`` when ``column > threshold``, else ``low``."""
    return df.withColumn(tag_col, F.when(above(column, threshold), F.lit(high)).otherwise(F.lit(low)))


def select_tags(df: DataFrame, *tags: str, tag_col: str = "tag") -> DataFrame:
    """Select one or several tagged branches."""
    return df.where(F.col(tag_col).isin(*tags))


def split_streams(df: DataFrame, tag_col: str = "tag") -> dict[str, DataFrame]:
    """Branches ``high`` and ``low`` of a tagged table."""
    return {"high": select_tags(df, "high", tag_col=tag_col), "low": select_tags(df, "low", tag_col=tag_col)}


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge same-shaped tables by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def connect_comap(
    high: DataFrame, low: DataFrame, id_col: str = "id", value_col: str = "temperature"
) -> DataFrame:
    """Two branches of different shape into one table.

    High rows become ``(id, temperature, "high temperature warning")``, low rows
    ``(id, "healthy")``; the missing temperature of a low row is null.
    """
    warnings = high.select(
        "seq", id_col, value_col, F.lit("high temperature warning").alias("status")
    )
    healthy = low.select("seq", id_col, F.lit("healthy").alias("status"))
    return warnings.unionByName(healthy, allowMissingColumns=True).select(
        "seq", id_col, value_col, "status"
    )


def warning_or_healthy(tagged: DataFrame, id_col: str = "id", value_col: str = "temperature", tag_col: str = "tag") -> DataFrame:
    """``connect_comap`` of both branches of a tagged table, in one pass over it."""
    high = F.col(tag_col) == "high"
    return tagged.select(
        "seq", id_col, F.when(high, F.col(value_col)).alias(value_col),
        F.when(high, "high temperature warning").otherwise("healthy").alias("status"),
    )


def freezing_alerts(
    df: DataFrame, threshold: float = 32.0, id_col: str = "id", value_col: str = "temperature"
) -> DataFrame:
    """Side output of the freezing job: ``freezing alert for <id>`` below ``threshold``."""
    return df.where(below(value_col, threshold)).select(
        "seq", id_col, F.concat(F.lit("freezing alert for "), F.col(id_col)).alias("alert")
    )
