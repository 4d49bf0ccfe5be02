"""Small inputs with known results."""

from __future__ import annotations

import pandas as pd

# Readings made up for the tests; seq is the arrival order.
SENSOR_ROWS = [
    (1, "boiler_2", 1700000003, 41.25),
    (2, "sensor_1", 1700000004, 12.5),
    (3, "sensor_15", 1700000006, 33.0),
    (4, "boiler_2", 1700000011, 40.0),
    (5, "sensor_1", 1700000012, 19.75),
    (6, "boiler_2", 1700000013, 44.5),
    (7, "attic_3", 1700000014, 29.5),
]

# Text made up for the tests; the first line has two spaces.
TEXT_ROWS = ["the  tide turns", "the boat waits", "salt on the rope", "rope on salt", "gulls call"]

# Shows and clicks made up for the tests.
ACTION_ROWS = [
    (1, "u7", 501, "show"),
    (2, "u7", 501, "click"),
    (3, "u9", 501, "show"),
    (4, "u9", 640, "show"),
    (5, "u9", 501, "show"),
    (6, "u3", 640, "show"),
    (7, "u3", 640, "click"),
    (8, "u9", 501, "click"),
]

# One sensor crossing every alert boundary.
BOUNDARY_ROWS = [
    (1, "s", 100, 20.0),
    (2, "s", 101, 21.0),
    (3, "s", 103, 21.0),
    (4, "s", 107, 31.0),
    (5, "s", 109, 0.0),
    (6, "s", 110, 30.0),
    (7, "s", 111, 32.0),
]

# A small behaviour log.
BEHAVIOR_ROWS = [
    (1, 10, 1, "pv", 1700000100),
    (2, 10, 1, "pv", 1700000104),
    (3, 20, 2, "pv", 1700000105),
    (1, 10, 1, "buy", 1700000106),
    (2, 10, 1, "pv", 1700003700),
]


def readings(rows=SENSOR_ROWS) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["seq", "id", "timestamp", "temperature"]).astype(
        {"seq": "int64", "timestamp": "int64", "temperature": "float64"}
    )


def text_lines(lines=TEXT_ROWS) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "line_id": pd.Series(range(len(lines)), dtype="int64"),
            "file_name": "lines.txt",
            "line_no": pd.Series(range(1, len(lines) + 1), dtype="int32"),
            "line": lines,
        }
    )


def user_actions(rows=ACTION_ROWS) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["seq", "user_id", "item_id", "action"]).astype(
        {"seq": "int64", "item_id": "int32"}
    )


def user_behavior(rows=BEHAVIOR_ROWS) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["user_id", "item_id", "category_id", "behavior", "timestamp"]).astype(
        {"user_id": "int64", "item_id": "int64", "category_id": "int32", "timestamp": "int64"}
    )


def sensor_feed(values: list) -> pd.DataFrame:
    n = len(values)
    return pd.DataFrame(
        {
            "seq": pd.Series(range(n), dtype="int64"),
            "topic_partition": pd.Series([0] * n, dtype="int32"),
            "arrived_at": pd.to_datetime(range(n), unit="s", utc=True).astype("datetime64[us, UTC]"),
            "value": values,
        }
    )
