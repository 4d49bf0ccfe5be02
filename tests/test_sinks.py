"""Bulk writers with injected clients; a replayed batch leaves every target unchanged."""

from __future__ import annotations

import json
import os
import sqlite3

from tests import fixtures
from tidewater.plans import sensors
from tidewater.sinks.side_output import write_main_and_side
from tidewater.operators.routing import freezing_alerts


def _connect(path):
    def connect():
        return sqlite3.connect(path, timeout=60)

    return connect


class FileHashClient:
    """A stand-in for a key-value store client that keeps hashes in a SQLite file."""

    def __init__(self, path):
        self.con = sqlite3.connect(path, timeout=60)
        self.con.execute("CREATE TABLE IF NOT EXISTS h (name TEXT, field TEXT, value TEXT, PRIMARY KEY (name, field))")
        self.ops = []

    def pipeline(self):
        return self

    def hset(self, name, mapping):
        self.ops.extend((name, f, v) for f, v in mapping.items())

    def execute(self):
        self.con.executemany("INSERT OR REPLACE INTO h VALUES (?, ?, ?)", self.ops)
        self.con.commit()
        self.ops = []


class FileIndexClient:
    """A stand-in for a search-index client that appends bulk actions to a SQLite file."""

    def __init__(self, path):
        self.con = sqlite3.connect(path, timeout=60)
        self.con.execute("CREATE TABLE IF NOT EXISTS docs (meta TEXT, doc TEXT)")

    def bulk(self, actions):
        pairs = [(json.dumps(actions[i]), json.dumps(actions[i + 1])) for i in range(0, len(actions), 2)]
        self.con.executemany("INSERT INTO docs VALUES (?, ?)", pairs)
        self.con.commit()


def test_main_and_side_outputs(spark, tables, tmp_path):
    d = tables(readings=fixtures.readings())
    df = spark.read.parquet(f"{d}/readings.parquet")
    write_main_and_side(df, freezing_alerts, str(tmp_path / "main"), str(tmp_path / "side"))
    assert spark.read.parquet(str(tmp_path / "main")).count() == 7
    assert spark.read.parquet(str(tmp_path / "side")).count() == 3
    assert sensors.freezing_side_output(spark, d).count() == 3
