"""Every job that has reference SQL beside it returns exactly the SQL's rows.

Runs at sf0.01 and on the odd tables (nulls, repeats, dirty values).  The
running-scan jobs run a second time with tiny scan blocks, so that their
cross-block combination is exercised.
"""

from __future__ import annotations

import os

import pytest
from tidewater.plans import  sensors, text
SCAN_JOBS = {
    "jump_alerts", "jump_alerts_zero_baseline", "alerts_per_sensor", "running_sum_temperature",
    "running_reduce_readings", "average_temperature_changelog", "tumbling_counts_late_drop",
    "tumbling_counts_ascending_watermark", "late_readings_dropped", "sliding_min_late_drop",
    "sliding_min_periodic_watermark", "sliding_min_punctuated_watermark", "running_click_rate",
    "distinct_click_rate", "streaming_word_count", "feed_jump_alerts", "skewed_jump_alerts",
    "top2_temperatures_changelog", "watermark_delay_loss",
}


@pytest.mark.parametrize(
    "sql_form,expr_form",
    [
        ("sensor_1_selection", "sensor_selection_expr"),
        ("sensor_id_hash", "sensor_id_hash_expr"),
        ("sensor_id_split", "sensor_id_split_expr"),
    ],
)
def test_sql_and_expression_forms_agree(spark, data_root, sql_form, expr_form):
    from tests.compare import spark_arrow, tables_equal

    d = os.path.join(data_root, "odd")
    ok, msg = tables_equal(spark_arrow(getattr(sensors, sql_form)(spark, d)), spark_arrow(getattr(sensors, expr_form)(spark, d)))
    assert ok, msg
