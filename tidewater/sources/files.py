"""File sources: headerless CSV tables, plain text files and a seeded sensor simulator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_csv_table(spark: SparkSession, path: str, schema: str, view: str | None = None) -> DataFrame:
    """A typed, headerless CSV file read with a declared schema (nothing inferred).

    With ``view`` the table is registered as a temporary view and scanned by name.
    """
    df = spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)
    if view:
        df.createOrReplaceTempView(view)
        return spark.table(view)
    return df


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain text files as ``(file_name, line)``; line feeds removed."""
    return spark.read.text(path, lineSep="\n").select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def random_walk_readings(
    spark: SparkSession,
    sensors: int = 10,
    steps: int = 100,
    seed: int = 0,
    start_epoch: int = 0,
    step_seconds: int = 1,
    mean: float = 60.0,
    spread: float = 20.0,
) -> DataFrame:
    """Simulated readings: each sensor starts near ``mean`` and adds unit noise every step.

    Distributed and reproducible: every (sensor, step) draws its noise from a
    hash of (seed, sensor, step), and the walk is a running sum per sensor.
    Output is ``(seq, id, timestamp, temperature)`` with ``seq`` ordered by
    (step, sensor), like an interleaved feed.
    """
    grid = spark.range(0, sensors * steps).select(
        (F.col("id") % sensors + 1).alias("sensor"), (F.col("id") / sensors).cast("long").alias("step"), F.col("id").alias("seq")
    )

    def normal(tag: int) -> F.Column:
        # Box-Muller from two hash-derived uniforms in (0, 1).
        h1 = F.xxhash64(F.lit(seed), F.lit(tag), F.col("sensor"), F.col("step"))
        h2 = F.xxhash64(F.lit(seed), F.lit(tag + 1), F.col("sensor"), F.col("step"))
        u1 = (F.pmod(h1, F.lit(1 << 52)).cast("double") + 1.0) / float((1 << 52) + 1)
        u2 = F.pmod(h2, F.lit(1 << 52)).cast("double") / float(1 << 52)
        return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)

    noise = F.when(F.col("step") == 0, F.lit(mean) + F.lit(spread) * normal(1)).otherwise(normal(3))
    w = Window.partitionBy("sensor").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walk = grid.withColumn("_n", noise).withColumn("temperature", F.sum("_n").over(w))
    return walk.select(
        "seq",
        F.concat(F.lit("sensor_"), F.col("sensor").cast("string")).alias("id"),
        (F.lit(start_epoch) + F.col("step") * F.lit(step_seconds)).alias("timestamp"),
        "temperature",
    )
