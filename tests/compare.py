"""Compare a Spark result with reference SQL run by DuckDB over the same tables.

Both sides go through Arrow; timestamps are compared as exact microsecond
counts (some event times are far beyond the range pandas can hold), integers
exactly and doubles with a relative tolerance, NaN equal to NaN.
"""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pyarrow as pa
import pyarrow.compute as pc

TABLES = ("readings", "skewed_readings", "sensor_feed", "temperatures", "user_actions", "user_behavior", "text_lines")


def _plain(table: pa.Table) -> pa.Table:
    cols = []
    for name, col in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(col.type):
            col = pc.cast(pc.cast(col, pa.timestamp("us", tz=None) if col.type.tz is None else pa.timestamp("us", tz="UTC")), pa.int64())
        cols.append(col)
    return pa.table(cols, names=table.column_names)


def duck_arrow(sql: str, data_dir: str) -> pa.Table:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return _plain(con.sql(sql).to_arrow_table())


def spark_arrow(df) -> pa.Table:
    return _plain(df.toArrow())


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("4bool", v)
    if isinstance(v, decimal.Decimal):
        v = int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, int):
        return ("2num", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, (list, tuple)):
        return ("6list", tuple(_norm(x) for x in v))
    return ("5str", str(v))


def _rows(table: pa.Table) -> list[tuple]:
    cols = [c.to_pylist() for c in table.columns]
    return [tuple(_norm(c[i]) for c in cols) for i in range(table.num_rows)]


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        x, y = a[1], b[1]
        if isinstance(x, int) and isinstance(y, int):
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    return a == b


def _key(r):
    return tuple(
        ("2num", round(x[1], 6)) if x[0] == "2num" and isinstance(x[1], float) else x for x in r
    )


def _exact_in_duckdb(actual: pa.Table, expected: pa.Table) -> tuple[bool, str]:
    con = duckdb.connect()
    con.register("a", actual)
    con.register("e", expected)
    extra = con.sql("SELECT count(*) FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM e)").fetchall()[0][0]
    missing = con.sql("SELECT count(*) FROM (SELECT * FROM e EXCEPT ALL SELECT * FROM a)").fetchall()[0][0]
    if extra or missing:
        sample = con.sql("SELECT * FROM a EXCEPT ALL SELECT * FROM e LIMIT 3").fetchall()
        return False, f"{extra} unexpected rows, {missing} missing rows; e.g. {sample}"
    return True, "ok"


def tables_equal(actual: pa.Table, expected: pa.Table, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of rows; column names and order must match."""
    if actual.column_names != expected.column_names:
        return False, f"columns differ: {actual.column_names} vs {expected.column_names}"
    if actual.num_rows != expected.num_rows:
        return False, f"row counts differ: {actual.num_rows} vs {expected.num_rows}"
    if actual.num_rows > 50000:
        exact = _exact_in_duckdb(actual, expected)
        floats = any(pa.types.is_floating(c.type) for c in actual.columns + expected.columns)
        if exact[0] or not floats:
            return exact
    a = sorted(_rows(actual), key=lambda r: str(_key(r)))
    e = sorted(_rows(expected), key=lambda r: str(_key(r)))
    for i, (ra, re_) in enumerate(zip(a, e)):
        if not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            return False, f"row {i} differs: {ra} vs {re_}"
    return True, "ok"


def check_against_sql(df, sql: str, data_dir: str, rel: float = 1e-9) -> tuple[bool, str]:
    return tables_equal(spark_arrow(df), duck_arrow(sql, data_dir), rel)


def pandas_to_arrow(pdf) -> pa.Table:
    return _plain(pa.Table.from_pandas(pdf, preserve_index=False))
