"""Item scoring jobs over the show / click log ``(seq, user_id, item_id, action)``.

Only the exact actions ``show`` and ``click`` count; everything else is
quarantined.  Running jobs follow ``seq`` within each item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import running
from tidewater.sources.tables import read_table


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_actions")


def user_action_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose action is exactly ``show`` or ``click`` (``user_action_rejects`` holds the rest)."""
    return running.valid_actions(_actions(spark, data_dir))


def user_action_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine side of validation: rows whose action is not exactly show or click, unchanged."""
    return running.invalid_actions(_actions(spark, data_dir))


USER_ACTION_REJECTS_SQL = """
SELECT seq, user_id, item_id, action FROM user_actions WHERE action IS NULL OR action NOT IN ('show', 'click')
"""


USER_ACTION_VALIDATION_SQL = """
SELECT seq, user_id, item_id, action FROM user_actions WHERE action IN ('show', 'click')
"""


def user_action_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first arrival of each (user, item, action) among valid rows."""
    valid = running.valid_actions(_actions(spark, data_dir))
    return running.first_occurrences(valid, ["user_id", "item_id", "action"])


USER_ACTION_DEDUP_SQL = """
SELECT min(seq) AS seq, user_id, item_id, action FROM user_actions
WHERE action IN ('show', 'click') GROUP BY user_id, item_id, action
"""


def running_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks so far / shows so far after each valid action of an item."""
    return running.running_click_rate(_actions(spark, data_dir))


_RATE_SQL = """
SELECT seq, item_id, CAST(c AS DOUBLE) / s AS rate FROM (
  SELECT seq, item_id,
         sum(CASE WHEN action = 'show' THEN 1 ELSE 0 END) OVER w AS s,
         sum(CASE WHEN action = 'click' THEN 1 ELSE 0 END) OVER w AS c
  FROM {src}
  WINDOW w AS (PARTITION BY item_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE s > 0
"""

RUNNING_CLICK_RATE_SQL = _RATE_SQL.format(
    src="(SELECT * FROM user_actions WHERE action IN ('show', 'click'))"
)


def distinct_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running click rate counting each user's show and click of an item once."""
    return running.distinct_click_rate(_actions(spark, data_dir))


DISTINCT_CLICK_RATE_SQL = _RATE_SQL.format(
    src="(SELECT min(seq) AS seq, item_id, action FROM user_actions WHERE action IN ('show', 'click') "
    "GROUP BY user_id, item_id, action)"
)


def final_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows, clicks and click-through rate per item over the whole log."""
    return running.final_click_rate(_actions(spark, data_dir))


_FINAL_SQL = """
SELECT item_id, count(*) FILTER (WHERE action = 'show') AS shows,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       CASE WHEN count(*) FILTER (WHERE action = 'show') > 0
            THEN CAST(count(*) FILTER (WHERE action = 'click') AS DOUBLE) / count(*) FILTER (WHERE action = 'show') END AS rate
FROM {src} GROUP BY item_id
"""

FINAL_CLICK_RATE_SQL = _FINAL_SQL.format(src="(SELECT * FROM user_actions WHERE action IN ('show', 'click'))")


def final_distinct_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final click-through rate counting each (user, item, action) once."""
    return running.final_click_rate(_actions(spark, data_dir), distinct=True)


FINAL_DISTINCT_CLICK_RATE_SQL = _FINAL_SQL.format(
    src="(SELECT DISTINCT user_id, item_id, action FROM user_actions WHERE action IN ('show', 'click'))"
)


# Jobs runnable by name.
JOBS = (
    "distinct_click_rate",
    "final_click_rate",
    "final_distinct_click_rate",
    "running_click_rate",
    "user_action_dedup",
    "user_action_rejects",
    "user_action_validation",
)
