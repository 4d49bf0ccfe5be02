"""Word counting over lines of text.

Two tokenisers, both with JVM split rules (see ``functions.strings``): the
batch job splits on every single space, the streaming job on runs of ASCII
white space.  Final counts are one aggregation with map-side combine, so a
very common word costs one row per task before the shuffle.  Running counts
(one output per occurrence) go through the skew-safe running scan ordered by
(line, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.strings import single_space_tokens, whitespace_tokens
from tidewater.operators.scan import Agg, running
from tidewater.operators.ranking import top_n


def line_tokens(df: DataFrame, tokenizer=single_space_tokens, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """One row per token: ``(line_id, pos, token)`` with 0-based positions."""
    return df.select(id_col, F.posexplode(tokenizer(F.col(line_col))).alias("pos", "token")).select(
        id_col, F.col("pos").cast("int").alias("pos"), "token"
    )


def word_count(df: DataFrame, tokenizer=single_space_tokens, line_col: str = "line") -> DataFrame:
    """Final count of every token: ``(word, cnt)``."""
    return (
        df.select(F.explode(tokenizer(F.col(line_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def running_word_count(df: DataFrame, tokenizer=whitespace_tokens, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Each token occurrence with its word's count so far, in (line, position) order.

    The running scan cuts blocks on ``line_id``, so a (word, block) group holds
    one word's occurrences within one block of lines.  Denser orderings (a
    packed or prefix-summed token offset) were measured slower: sparse offsets
    multiply the per-block summaries, and a global prefix over lines costs an
    extra scan and join.
    """
    toks = line_tokens(df, tokenizer, line_col, id_col).withColumnRenamed("token", "word")
    out = running(toks, ["word"], [id_col, "pos"], [Agg("cnt", "count", F.lit(1))])
    return out.select(id_col, "pos", "word", F.col("cnt").cast("bigint").alias("cnt"))


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ties by word in code-point order."""
    ranked = top_n(counts, [F.col("cnt").desc(), F.col("word").asc()], n)
    return ranked.select("rank", "word", "cnt")
