"""Readers for the library's input tables, text landings and topics."""

from tidewater.sources.files import random_walk_readings, read_csv_table, read_text_files
from tidewater.sources.tables import (
    READINGS_SCHEMA,
    SENSOR_FEED_SCHEMA,
    TEMPERATURES_SCHEMA,
    TEXT_LINES_SCHEMA,
    USER_ACTIONS_SCHEMA,
    USER_BEHAVIOR_SCHEMA,
    read_table,
    register_table,
)

__all__ = [
    "READINGS_SCHEMA",
    "SENSOR_FEED_SCHEMA",
    "TEMPERATURES_SCHEMA",
    "TEXT_LINES_SCHEMA",
    "USER_ACTIONS_SCHEMA",
    "USER_BEHAVIOR_SCHEMA",
    "random_walk_readings",
    "read_csv_table",
    "read_table",
    "read_text_files",
    "register_table",
]
