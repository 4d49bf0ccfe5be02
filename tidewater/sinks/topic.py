"""Publishing text values to a message topic.

Rows are written without a message key.  Delivery is at-least-once: a
restarted stream may resend its last micro-batch.  Needs Spark's Kafka
connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Batch write of the ``value`` column to ``topic``."""
    writer = df.select("value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.option("topic", topic).save()


def stream_to_topic(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Streaming write of the ``value`` column to ``topic``; returns the running query."""
    return (
        df.select("value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
