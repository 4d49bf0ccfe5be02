"""User-defined functions callable from the DataFrame API and from SQL.

* scalar: the scaled string hash, a SQL function whose body is a native
  expression (see ``functions.hashing``);
* table function: the parts of an id split on ``_`` with their lengths, a SQL
  table function, joined laterally;
* aggregate: a pandas mean registered by name.  To keep a hot key from
  landing in one Python worker it is applied per (key, arrival block), whose
  size is bounded, and the partial means are merged by count;
* map with set-up: a per-task hook that runs once before the task's first
  row, as a ``mapInPandas`` over the partition's batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.strings import java_split


def _split_sql(arg: str, sep: str) -> str:
    stripped = f"regexp_replace({arg}, '(?:{sep})+\\\\z', '')"
    return (
        f"CASE WHEN {arg} IS NULL THEN NULL WHEN {arg} = '' THEN array('') "
        f"WHEN {stripped} = '' THEN CAST(array() AS ARRAY<STRING>) "
        f"ELSE split({stripped}, '{sep}', -1) END"
    )


def register_id_parts(spark: SparkSession, name: str = "id_parts", sep: str = "_") -> str:
    """Register ``name(s STRING) RETURNS TABLE(pos INT, word STRING, length INT)``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
        "RETURNS TABLE(pos INT, word STRING, length INT) RETURN "
        f"SELECT CAST(p AS INT) AS pos, w AS word, CAST(char_length(w) AS INT) AS length "
        f"FROM (SELECT posexplode({_split_sql('s', sep)}) AS (p, w))"
    )
    return name


def id_parts(c: str, sep: str = "_") -> Column:
    """Expression form of the table function: array of ``(pos, word, length)`` structs."""
    parts = java_split(F.col(c), sep)
    return F.transform(
        parts,
        lambda w, i: F.struct(i.cast("int").alias("pos"), w.alias("word"), F.char_length(w).cast("int").alias("length")),
    )


def lateral_id_parts(df: DataFrame, c: str = "id", sep: str = "_") -> DataFrame:
    """Inner lateral join of each row with its id parts (no parts: no row)."""
    return df.select("*", F.inline(id_parts(c, sep)))


def mean_udaf():
    @F.pandas_udf("double")
    def mean_of(v: pd.Series) -> float:
        return float(v.mean(skipna=False)) if len(v) else float("nan")

    return mean_of


def count_udaf():
    @F.pandas_udf("long")
    def count_of(v: pd.Series) -> int:
        return int(v.notna().sum())

    return count_of


def register_mean(spark: SparkSession, name: str = "mean_of", count_name: str = "count_of") -> tuple[str, str]:
    """Register the pandas mean and count aggregates for SQL use."""
    spark.udf.register(name, mean_udaf())
    spark.udf.register(count_name, count_udaf())
    return name, count_name


def mean_by_key_sql(
    view: str, key: str, value: str, order: str, fn: str = "mean_of", count_fn: str = "count_of", block: int = 1 << 20,
) -> str:
    """SQL applying aggregate ``fn`` per (key, arrival block), merged by ``count_fn``.

    A single block is returned as is; several are merged as a count-weighted
    mean.  Null values are ignored.  A NaN mean (from a NaN value, or from
    both infinities) cannot leave a pandas function as a double: the Arrow
    conversion turns it into null.  Every block holds at least one value, so
    a null partial mean stands for NaN, and makes the key's mean NaN.
    """
    return f"""
SELECT {key}, CASE WHEN count(part_mean) < count(*) THEN CAST('NaN' AS DOUBLE)
                   WHEN count(*) = 1 THEN first(part_mean)
                   ELSE sum(part_mean * part_n) / sum(part_n) END AS avg_temp
FROM (SELECT {key}, {fn}({value}) AS part_mean, CAST({count_fn}({value}) AS DOUBLE) AS part_n
      FROM {view} WHERE {value} IS NOT NULL
      GROUP BY {key}, {order} DIV {block})
GROUP BY {key}
"""


def map_with_setup(df: DataFrame, setup: Callable[[], str], out_schema: str = "seq BIGINT, label STRING") -> DataFrame:
    """Map each row to ``(seq, label)`` where ``label`` comes from ``setup()``.

    ``setup`` runs once per task, before the task's first row.
    """

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        label = setup()
        for pdf in batches:
            yield pd.DataFrame({"seq": pdf["seq"], "label": label})

    return df.select("seq").mapInPandas(per_task, out_schema)
