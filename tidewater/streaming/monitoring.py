"""The whole monitoring job over raw messages, run batch by batch.

Each batch gives valid readings to one table, invalid messages unchanged to a
quarantine, and freezing, jump and rising alerts to one log.  A batch writes
into folders of its own and hands its sensors' states on last.  A run that was
stopped between any two writes does its batch again from the same states and
writes the same rows over the first ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import parsed_rows
from tidewater.operators.alerts import deadlines_of, jumped, kept_values, with_previous
from tidewater.streaming.carried import TIMED_SCHEMA, newest_batch, rows_carried, rows_with_deadlines, write_batch
from tidewater.streaming.jobs import read_feed_stream, run_available

ALERT_SCHEMA = "seq BIGINT, kind STRING, id STRING, temperature DOUBLE"


def monitoring_batch_writer(
    output: str, carried: str, freezing_below: float = 32.0, threshold: float = 10.0, delay: int = 5
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing ``readings``, ``quarantine`` and ``alerts`` below ``output``."""

    def write(batch_df: DataFrame, batch_id: int) -> None:
        # Parsed once for all tables; only invalid messages are kept as they came.
        as_it_came = F.when(~F.col("valid"), F.struct(*batch_df.columns)).alias("invalid")
        messages = parsed_rows(batch_df, valid=None).select("seq", "id", "timestamp", "temperature", as_it_came)
        readings = messages.where("invalid IS NULL").drop("invalid")

        new = kept_values(readings).withColumns({"shown": F.col("temperature"), "carried": F.lit(False)})
        before = rows_carried(batch_df.sparkSession, carried, batch_id, TIMED_SCHEMA).withColumn("carried", F.lit(True))
        rows = with_previous(before.unionByName(new))
        messages.persist()
        rows.persist()  # one scan for all alerts
        try:
            write_batch(messages.where("invalid IS NOT NULL").select("invalid.*"), f"{output}/quarantine", batch_id)
            write_batch(readings, f"{output}/readings", batch_id)

            checks = {"freezing": F.col("temperature") < freezing_below, "jump": jumped(threshold)}
            kinds = F.array_compact(F.array(*[F.when(check, F.lit(kind)) for kind, check in checks.items()]))
            at_once = rows.where(~F.col("carried")).select(
                "seq", F.explode(kinds).alias("kind"), "id", "temperature", F.lit(None).cast("long").alias("alert_time"), F.lit(False).alias("open")
            )
            risen = deadlines_of(rows, delay).select(
                F.col("arm_seq").alias("seq"), F.lit("rising").alias("kind"), "id", F.col("arm_value").alias("temperature"), "alert_time", "open"
            )
            alerts = write_batch(at_once.unionByName(risen), f"{output}/alerts", batch_id)
            armed = alerts.where("open").withColumnsRenamed({"seq": "arm_seq", "temperature": "arm_value"})
            write_batch(rows_with_deadlines(rows, armed, delay), carried, batch_id)
        finally:
            rows.unpersist()
            messages.unpersist()

    return write


def run_monitoring(spark: SparkSession, landing: str, output: str, checkpoint: str, delay: int = 5) -> None:
    """One run over the raw messages landed since the last run."""
    run_available(read_feed_stream(spark, landing), f"{checkpoint}/progress", monitoring_batch_writer(output, f"{checkpoint}/carried", delay=delay))


def read_alert_log(spark: SparkSession, output: str, ended: bool = True) -> DataFrame:
    """Alerts raised so far.  With ``ended``, no message will follow, and deadlines still armed have fired."""
    rows = spark.read.schema(f"{ALERT_SCHEMA}, open BOOLEAN, batch BIGINT").parquet(f"{output}/alerts")
    raised = ~F.col("open")
    if ended:
        raised = raised | (F.col("batch") == F.lit(newest_batch(rows)))
    return rows.where(raised).drop("open", "batch")
