"""Abandoned carts as a stream that reports each cart once.

A cart is reported when no purchase can settle it any more: with a promise of
how far the log is out of order, as soon as any later row has passed the wait by
so much, so users who fall silent are reported too; without one, when the input
ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.behavior import carts_without_purchase
from tidewater.sources.tables import USER_BEHAVIOR_SCHEMA
from tidewater.streaming.carried import newest_batch, rows_carried, write_batch
from tidewater.streaming.jobs import run_available

ACT_SCHEMA = "user_id BIGINT, item_id BIGINT, behavior STRING, timestamp BIGINT"
# Latest time in the log, and the time up to which all carts were judged.
PROGRESS_SCHEMA = "latest BIGINT, judged BIGINT"
CART_SCHEMA = "user_id BIGINT, item_id BIGINT, cart_time BIGINT"


def _report(spark: SparkSession, output: str, acts: str, batch_id: int, after: int | None, upto: int | None, wait: int) -> None:
    """Write the abandoned carts later than ``after`` and not later than ``upto``; null bounds leave that side open."""
    rows, t = spark.read.schema(ACT_SCHEMA).parquet(acts), F.col("timestamp")
    if after is not None:
        rows = rows.where(t > after)
    if upto is not None:
        rows = rows.where((t <= upto) | ((F.col("behavior") == "buy") & (t <= upto + wait)))
    write_batch(carts_without_purchase(rows, wait), output, batch_id)


def cart_batch_writer(output: str, state: str, wait: int, disorder: int | None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function keeping carts and purchases, and reporting the carts whose wait is over."""

    def write(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        acts = batch_df.where(F.col("behavior").isin("cart", "buy")).select("user_id", "item_id", "behavior", "timestamp")
        write_batch(acts.distinct(), f"{state}/acts", batch_id)
        latest, judged = rows_carried(spark, f"{state}/progress", batch_id, PROGRESS_SCHEMA).first() or (None, None)
        latest = batch_df.agg(F.greatest(F.max("timestamp"), F.lit(latest).cast("long"))).first()[0]
        if disorder is not None and latest is not None:
            upto = latest - disorder - wait - 1
            if judged is None or upto > judged:
                _report(spark, output, f"{state}/acts", batch_id, judged, upto, wait)
                judged = upto
        write_batch(spark.createDataFrame([(latest, judged)], PROGRESS_SCHEMA), f"{state}/progress", batch_id)

    return write


def run_abandoned_carts(spark: SparkSession, landing: str, output: str, checkpoint: str, wait: int = 3600, disorder: int | None = None) -> None:
    """One run over the behaviour records landed since the last run; waiting carts are kept for the next.

    ``disorder`` promises that no row comes more than so many seconds of event
    time after a later one.
    """
    log = spark.readStream.schema(USER_BEHAVIOR_SCHEMA).parquet(landing)
    run_available(log, f"{checkpoint}/progress", cart_batch_writer(output, f"{checkpoint}/state", wait, disorder))


def finish_abandoned_carts(spark: SparkSession, output: str, checkpoint: str, wait: int = 3600) -> None:
    """Report the carts still waiting at the end of the input.  Doing it again changes nothing."""
    acts = f"{checkpoint}/state/acts"
    following = newest_batch(spark.read.schema(ACT_SCHEMA).parquet(acts)) + 1
    judged = rows_carried(spark, f"{checkpoint}/state/progress", following, PROGRESS_SCHEMA).first()["judged"]
    _report(spark, output, acts, following, judged, None, wait)
