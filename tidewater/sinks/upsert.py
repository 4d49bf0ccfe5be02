"""Upsert into a relational table keyed by one column, in bulk, per partition.

The batch is first reduced to one row per key (last arrival wins), so the
order in which partitions are written does not matter and a replayed batch
writes the same values again.  ``connect`` is a zero-argument factory that
returns a DB-API 2 connection; it runs on the executors, so the caller
decides the driver, URL and credentials.  The statement is the target's own
upsert form, for example ``INSERT ... ON CONFLICT (sensor) DO UPDATE SET
temp = excluded.temp`` or ``INSERT ... ON DUPLICATE KEY UPDATE temp =
VALUES(temp)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tidewater.sinks.latest import latest_per_key


def upsert_statement(table: str, key: str, value: str, dialect: str = "standard") -> str:
    if dialect == "mysql":
        return (
            f"INSERT INTO {table} ({key}, {value}) VALUES (%s, %s) "
            f"ON DUPLICATE KEY UPDATE {value} = VALUES({value})"
        )
    return (
        f"INSERT INTO {table} ({key}, {value}) VALUES (?, ?) "
        f"ON CONFLICT ({key}) DO UPDATE SET {value} = excluded.{value}"
    )


def write_upserts(
    df: DataFrame,
    connect: Callable[[], object],
    statement: str,
    key: str = "id",
    value: str = "temperature",
    order: str = "seq",
    chunk: int = 1000,
    skip_nan: bool = True,
) -> None:
    """Reduce ``df`` to the last value per key and upsert it, one bulk call per chunk."""
    latest = latest_per_key(df, key, value, order, skip_nan=skip_nan)

    def write_partition(rows: Iterable) -> None:
        conn = None
        batch = []
        for row in rows:
            if conn is None:
                conn = connect()
            batch.append((row[0], row[1]))
            if len(batch) >= chunk:
                conn.cursor().executemany(statement, batch)
                batch = []
        if conn is not None:
            if batch:
                conn.cursor().executemany(statement, batch)
            conn.commit()
            conn.close()

    latest.foreachPartition(write_partition)


def upsert_batch_writer(connect: Callable[[], object], statement: str, **kw):
    """A ``foreachBatch`` function for streams: each micro-batch is upserted as above."""

    def write(batch_df: DataFrame, batch_id: int) -> None:
        write_upserts(batch_df, connect, statement, **kw)

    return write
