"""Typed scans of the stored tables.

Every table is read with a declared schema: nothing is inferred from the
data, so a malformed file fails loudly instead of silently changing a type.
Parquet scans keep projection and filter push-down, so a job that needs two
columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Typed sensor readings in arrival order (seq is the arrival offset).
READINGS_SCHEMA = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"
# Raw reading messages as they come off a message topic.
SENSOR_FEED_SCHEMA = "seq BIGINT, topic_partition INT, arrived_at TIMESTAMP, value STRING"
# Current contents of the latest-temperature store.
TEMPERATURES_SCHEMA = "sensor STRING, temp DOUBLE"
# Show / click log used for item scoring.
USER_ACTIONS_SCHEMA = "seq BIGINT, user_id STRING, item_id INT, action STRING"
# Five-field behaviour log (page views, carts, favourites, purchases).
USER_BEHAVIOR_SCHEMA = (
    "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, timestamp BIGINT"
)
# Lines of landed text files.
TEXT_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, line STRING"

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "skewed_readings": READINGS_SCHEMA,
    "sensor_feed": SENSOR_FEED_SCHEMA,
    "temperatures": TEMPERATURES_SCHEMA,
    "user_actions": USER_ACTIONS_SCHEMA,
    "user_behavior": USER_BEHAVIOR_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream: new files in the folder become new input."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table_path(data_dir, name))


def register_table(spark: SparkSession, data_dir: str, name: str, view: str | None = None) -> DataFrame:
    """Register a typed scan as a temporary view and return ``spark.table(view)``."""
    read_table(spark, data_dir, name).createOrReplaceTempView(view or name)
    return spark.table(view or name)
