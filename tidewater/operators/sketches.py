"""Small-memory estimates for very large logs.

``distinct_per_key`` aggregates one theta sketch per key (Dasgupta et al., *A
Framework for Estimating Stream Expression Cardinalities*, 2016).  Tasks merge
their rows into sketches before the shuffle, so a hot key costs one sketch of
bounded size per task, never all of its rows.

``heavy_hitters`` uses mergeable Misra-Gries summaries (Misra and Gries, 1982;
Agarwal et al., *Mergeable Summaries*, 2012).  Each task folds its rows into
at most ``capacity`` counters with vectorised batch updates; the summaries of
all tasks are added up.  Every estimate is below the true count by at most
``V / (capacity + 1)`` where ``V`` is the total count, so with the default
capacity the error stays under 0.05 % of ``V``.  An item is reported when its
estimate reaches ``report_share`` of ``V``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_key(df: DataFrame, key: str, value_col: str, log_entries: int = 14, out_col: str = "distinct_est") -> DataFrame:
    """Estimated number of distinct non-null ``value_col`` per ``key``.

    Exact up to ``2 ** log_entries`` distinct values; above, the relative
    standard error is ``2 ** (-log_entries / 2)``.
    """
    hashed = F.when(F.col(value_col).isNotNull(), F.xxhash64(value_col))
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(hashed, log_entries))
    return df.groupBy(F.col(key).cast("bigint").alias(key)).agg(estimate.cast("double").alias(out_col))


def _misra_gries(key: str, capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            counters = counters.add(pdf[key].value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({key: counters.index.astype("int64"), "_c": counters.to_numpy(dtype="int64")})

    return summarise


def heavy_hitters(
    df: DataFrame, key: str, capacity: int = 2000, report_share: float = 0.0075, out_col: str = "count_est"
) -> DataFrame:
    """Keys whose estimated count reaches ``report_share`` of all rows, with estimates.

    ``key`` must be a non-null BIGINT column.  The total row count is one
    scalar, counted first; the summaries are then merged and filtered against
    it, so nothing is joined and every task summarises its rows once.
    """
    keys = df.select(F.col(key).cast("bigint").alias(key))
    total = keys.count()
    summaries = keys.mapInPandas(_misra_gries(key, capacity), f"{key} BIGINT, _c BIGINT")
    merged = summaries.groupBy(key).agg(F.sum("_c").alias("_c"))
    return merged.where(F.col("_c") >= F.lit(total * report_share)).select(
        key, F.col("_c").cast("double").alias(out_col)
    )
