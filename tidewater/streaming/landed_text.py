"""Running word counts over streams of lines, and over text files of any size landing in a folder.

Spark cuts a large file into blocks for many tasks, which know only the byte
where their block starts.  The lines of every block are counted first; sums over
the blocks before then give each line its number in the file, and each token its
place among all tokens of the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.strings import whitespace_tokens
from tidewater.operators.scan import Agg, running
from tidewater.operators.words import line_tokens
from tidewater.streaming.carried import carrying_batch_writer
from tidewater.streaming.jobs import run_available

TOTALS_SCHEMA = "word STRING, cnt BIGINT"
LINE_TOTALS_SCHEMA = "line_id BIGINT, pos INT, word STRING, cnt BIGINT"


def landed_lines(spark: SparkSession, folder: str, named: bool = False) -> DataFrame:
    """New lines in ``folder`` as ``file_name, path, block, line``; only a line feed ends a line.

    ``file_name`` is the file's path, or with ``named`` what the ``file_name=...``
    folder around it says.
    """
    reader, path = spark.readStream, F.col("_metadata.file_path")
    if named:
        reader = reader.schema("value STRING, file_name STRING")
    name = F.col("file_name") if named else path
    block = F.col("_metadata.file_block_start")
    return reader.text(folder, lineSep="\n").select(name.alias("file_name"), path.alias("path"), block.alias("block"), F.col("value").alias("line"))


def placed_tokens(lines: DataFrame) -> DataFrame:
    """Every token of a batch of ``landed_lines``: ``file_name, line_no, pos, word, place``.

    ``place`` numbers all tokens from 0, by file name, line and position.
    """
    words = whitespace_tokens(F.col("line"))
    rows = lines.select("file_name", "path", "block", F.monotonically_increasing_id().alias("at"), words.alias("words"))
    blocks = rows.groupBy("file_name", "path", "block").agg(F.count(F.lit(1)).alias("n_lines"), F.sum(F.size("words")).alias("n_words"))
    whole = Window.orderBy("file_name", "path", "block").rowsBetween(Window.unboundedPreceding, -1)
    own_file = Window.partitionBy("file_name").orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        F.col("path").alias("of_path"), F.col("block").alias("of_block"),
        F.coalesce(F.sum("n_lines").over(own_file), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("n_words").over(whole), F.lit(0)).alias("words_before"),
    )
    in_block = Window.partitionBy("path", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = rows.withColumns({"line_in_block": F.row_number().over(in_block), "words_up_to": F.sum(F.size("words")).over(in_block)})
    placed = numbered.join(starts, (F.col("path") == F.col("of_path")) & (F.col("block") == F.col("of_block")))
    line_no = (F.col("lines_before") + F.col("line_in_block")).cast("int")
    first = F.col("words_before") + F.col("words_up_to") - F.size("words")
    return placed.select("file_name", line_no.alias("line_no"), first.alias("first"), F.posexplode("words").alias("pos", "word")).select(
        "file_name", "line_no", "pos", "word", (F.col("first") + F.col("pos")).alias("place")
    )


def word_count_batch_writer(output: str, carried: str):
    """Running counts of each batch; the total of every word is carried on.

    A total comes before the new tokens as one that counts for many, so a common
    word stays split over many tasks.
    """

    def step(new: DataFrame, before: DataFrame) -> DataFrame:
        totals = before.select("word", F.col("cnt").alias("n"), F.lit(-1).cast("long").alias("place"))
        tokens = placed_tokens(new).withColumn("n", F.lit(1).cast("long")).unionByName(totals, allowMissingColumns=True)
        counted = running(tokens, ["word"], ["place"], [Agg("cnt", "sum", F.col("n"))])
        return counted.where("place >= 0").select("file_name", "line_no", "pos", "word", "cnt")

    def carry(new: DataFrame, before: DataFrame, written: DataFrame) -> DataFrame:
        return before.unionByName(written.select("word", "cnt")).groupBy("word").agg(F.max("cnt").alias("cnt"))

    return carrying_batch_writer(step, carry, output, carried, TOTALS_SCHEMA)


def line_word_count_batch_writer(output: str, carried: str):
    """Running counts of each batch of lines with rising ``line_id``: ``line_id, pos, word, cnt``."""

    def step(new: DataFrame, before: DataFrame) -> DataFrame:
        tokens = line_tokens(new, whitespace_tokens).withColumnRenamed("token", "word").withColumns({"n": F.lit(1).cast("long"), "carried": F.lit(False)})
        rows = tokens.unionByName(before.withColumnRenamed("cnt", "n").withColumn("carried", F.lit(True)))
        counted = running(rows, ["word"], ["line_id", "pos"], [Agg("cnt", "sum", F.col("n"))])
        return counted.where(~F.col("carried")).select("line_id", "pos", "word", "cnt")

    def carry(new: DataFrame, before: DataFrame, written: DataFrame) -> DataFrame:
        last = F.max(F.struct("line_id", "pos", "cnt")).alias("last")
        return before.unionByName(written).groupBy("word").agg(last).select("last.line_id", "last.pos", "word", "last.cnt")

    return carrying_batch_writer(step, carry, output, carried, LINE_TOTALS_SCHEMA)


def run_landed_word_count(lines: DataFrame, output: str, checkpoint: str) -> None:
    """One run over the ``landed_lines`` that came since the last run, which continues its counts.

    Files that land together are counted in order of their names.
    """
    run_available(lines, f"{checkpoint}/progress", word_count_batch_writer(output, f"{checkpoint}/carried"))
