"""Word counting jobs over landed text lines ``(line_id, file_name, line_no, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.strings import single_space_tokens, whitespace_tokens
from tidewater.operators import words
from tidewater.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines").select("line_id", "line")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned tokens of each line, split on single spaces."""
    return words.line_tokens(_lines(spark, data_dir), single_space_tokens)


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of each single-space token over all lines."""
    return words.word_count(_lines(spark, data_dir), single_space_tokens)


def final_whitespace_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of each white-space-run token over all lines."""
    return words.word_count(_lines(spark, data_dir), whitespace_tokens)


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token occurrence with its word's running count, in (line, position) order."""
    return words.running_word_count(_lines(spark, data_dir), whitespace_tokens)


def word_count_top_n(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent single-space tokens with ranks."""
    return words.top_words(batch_word_count(spark, data_dir), n)


def _tokens_sql(sep_regex: str) -> str:
    return f"""
WITH s AS (SELECT line_id,
  CASE WHEN line = '' THEN ['']
       WHEN regexp_replace(line, '({sep_regex})+$', '') = '' THEN []::VARCHAR[]
       ELSE regexp_split_to_array(regexp_replace(line, '({sep_regex})+$', ''), '{sep_regex}') END AS toks
  FROM text_lines),
e AS (SELECT line_id, toks, generate_subscripts(toks, 1) AS i FROM s),
tok AS (SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token FROM e)
"""


_SPACE = " "
_WS = "[ \\t\\n\\x0B\\f\\r]+"

LINE_TOKENS_SQL = _tokens_sql(_SPACE) + "SELECT line_id, pos, token FROM tok"
BATCH_WORD_COUNT_SQL = _tokens_sql(_SPACE) + "SELECT token AS word, count(*) AS cnt FROM tok GROUP BY token"
FINAL_WHITESPACE_WORD_COUNT_SQL = _tokens_sql(_WS) + "SELECT token AS word, count(*) AS cnt FROM tok GROUP BY token"
STREAMING_WORD_COUNT_SQL = _tokens_sql(_WS) + """
SELECT line_id, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM tok
"""
WORD_COUNT_TOP_N_SQL = _tokens_sql(_SPACE) + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt FROM (
  SELECT token AS word, count(*) AS cnt FROM tok GROUP BY token ORDER BY cnt DESC, word LIMIT 20)
"""


# Jobs runnable by name.
JOBS = (
    "batch_word_count",
    "final_whitespace_word_count",
    "line_tokens",
    "streaming_word_count",
    "word_count_top_n",
)
