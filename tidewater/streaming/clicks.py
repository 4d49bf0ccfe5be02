"""Running click rates as a stream.

Shows and clicks so far of each item are carried from batch to batch; within a
batch a busy item is split over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.running import action_counts, click_rates_of, first_occurrences, valid_actions
from tidewater.streaming.carried import carrying_batch_writer, write_batch
from tidewater.streaming.jobs import read_actions_stream, run_available, split_batch_writer

ACTION_SCHEMA = "seq BIGINT, user_id STRING, item_id INT, action STRING"
COUNT_SCHEMA = "seq BIGINT, item_id INT, shows BIGINT, clicks BIGINT"


def _not_seen(actions: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The first of each (user, item, action) that no batch before ``batch_id`` had."""
    new = first_occurrences(actions, ["user_id", "item_id", "action"], "seq")
    if not batch_id:
        return new
    earlier = actions.sparkSession.read.schema(f"{ACTION_SCHEMA}, batch BIGINT").parquet(folder).where(F.col("batch") < batch_id)
    seen = earlier.select(*[F.col(c).alias(f"seen_{c}") for c in ("user_id", "item_id", "action")])
    same = F.col("user_id").eqNullSafe(F.col("seen_user_id")) & (F.col("item_id") == F.col("seen_item_id")) & (F.col("action") == F.col("seen_action"))
    return new.join(seen, same, "left_anti")


def click_rate_batch_writer(output: str, carried: str, distinct: bool = False) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function giving an item's rate after each valid action; with ``distinct``, a user's repeats don't count."""

    def step(new: DataFrame, before: DataFrame) -> DataFrame:
        rows = action_counts(new, "seq", "item_id").withColumn("carried", F.lit(False)).unionByName(before.withColumn("carried", F.lit(True)))
        return click_rates_of(rows, "carried").where(~F.col("carried")).drop("carried")

    def carry(new: DataFrame, before: DataFrame, written: DataFrame) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in ("shows", "clicks")]
        return before.unionByName(action_counts(new, "seq", "item_id")).groupBy("item_id").agg(F.max("seq").alias("seq"), *sums)

    write_rates = carrying_batch_writer(step, carry, output, f"{carried}/counts", COUNT_SCHEMA)
    if not distinct:
        return write_rates

    def write(batch_df: DataFrame, batch_id: int) -> None:
        actions = valid_actions(batch_df.select("seq", "user_id", "item_id", "action"))
        write_rates(write_batch(_not_seen(actions, f"{carried}/actions", batch_id), f"{carried}/actions", batch_id), batch_id)

    return write


def run_click_rates(
    spark: SparkSession, landing: str, rates_out: str, valid_out: str, quarantine_out: str, checkpoint: str, distinct: bool = False
) -> None:
    """Running click rates from newly landed actions; skipped actions go to quarantine.

    Two queries over the same landing folder, each with its own checkpoint: the
    rates, and the validation that writes valid rows and quarantines the rest
    unchanged.
    """
    run_available(read_actions_stream(spark, landing), f"{checkpoint}/rates", click_rate_batch_writer(rates_out, f"{checkpoint}/carried", distinct))
    valid = F.col("action").isin("show", "click")
    run_available(read_actions_stream(spark, landing), f"{checkpoint}/validation", split_batch_writer(valid, valid_out, quarantine_out))
