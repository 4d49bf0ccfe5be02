"""Printing results with an optional label, for a table or a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str | None) -> DataFrame:
    """``df`` with a leading ``label`` column (unchanged when ``label`` is None)."""
    if label is None:
        return df
    return df.select(F.lit(label).alias("label"), *df.columns)


def print_rows(df: DataFrame, label: str | None = None, n: int = 20) -> None:
    labelled(df, label).show(n, truncate=False)


def print_stream(df: DataFrame, checkpoint: str, label: str | None = None, mode: str = "append"):
    """Start a console sink for a stream; returns the running query."""
    return (
        labelled(df, label).writeStream.format("console").outputMode(mode)
        .option("truncate", "false").option("checkpointLocation", checkpoint).start()
    )
