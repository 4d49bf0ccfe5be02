"""Table functions over each key's rows in order, callable from SQL and from DataFrames.

Spark sends all rows of a key, in order, to one new object of the function's
class, calls ``eval`` for each row and ``terminate`` after the last.  A user's own
function is a class of that kind, registered like ``Sessions``.

Each row that Spark hands over costs far more time than the call.  ``packed`` puts
up to a thousand rows of a key into one; a registered function takes packs like
the rows in them.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.dealing import dealt

SESSIONS_SCHEMA = "user_id BIGINT, session_start BIGINT, session_end BIGINT, events BIGINT, views BIGINT, purchases BIGINT"


class Sessions:
    """Sum up a user's visits: a row more than ``gap`` seconds after the one before it starts a new visit.

    Takes rows with ``user_id, timestamp, behavior``, by user and in time order,
    and holds one visit at a time.
    """

    def __init__(self) -> None:
        self.visit: list | None = None

    def eval(self, row: Row, gap: int) -> Iterator[tuple]:
        time, behavior = row["timestamp"], row["behavior"]
        if self.visit and time - self.visit[2] > gap:
            yield tuple(self.visit)
            self.visit = None
        if not self.visit:
            self.visit = [row["user_id"], time, time, 0, 0, 0]
        self.visit[2] = time
        self.visit[3] += 1
        self.visit[4] += behavior == "pv"
        self.visit[5] += behavior == "buy"

    def terminate(self) -> Iterator[tuple]:
        if self.visit:
            yield tuple(self.visit)


def packed(rows: DataFrame, key: str, order: str, size: int = 1000) -> DataFrame:
    """Each key's rows in order, up to ``size`` of them in one: ``key, pack, packed_rows``, to be ordered by ``pack``.

    ``packed_rows`` has a list for each column.  All columns must be of types that Spark can sort.
    """
    place = F.row_number().over(Window.partitionBy(key).orderBy(order))
    row = F.struct(order, *[c for c in rows.columns if c != order])
    packs = dealt(rows, key).select(key, F.floor((place - 1) / size).alias("pack"), row.alias("_row"))
    lists = packs.groupBy(key, "pack").agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
    return lists.select(key, "pack", F.struct(*[F.col("_rows")[c].alias(c) for c in rows.columns]).alias("packed_rows"))


def _unpacked(row: Row) -> Iterator[Row]:
    if "packed_rows" not in row:
        yield row
    else:
        lists = row["packed_rows"]
        named = Row(*lists.__fields__)
        for values in zip(*lists):
            yield named(*values)


def taking_packs(function: type) -> type:
    """A table function that calls ``function`` for every row, be it alone or in a pack."""

    class TakingPacks:
        def __init__(self) -> None:
            self.function = function()

        def eval(self, row: Row, *arguments: object) -> Iterator[tuple]:
            for each in _unpacked(row):
                yield from self.function.eval(each, *arguments) or ()

        def terminate(self) -> Iterator[tuple]:
            if hasattr(self.function, "terminate"):
                yield from self.function.terminate() or ()

    return TakingPacks


def register_table_function(spark: SparkSession, name: str, function: type, schema: str) -> None:
    """Make a class callable by name: ``SELECT * FROM name(TABLE(rows) PARTITION BY key ORDER BY (time), ...)``."""
    spark.udtf.register(name, F.udtf(taking_packs(function), returnType=schema))


def over_keys(rows: DataFrame, function: type, schema: str, key: str, order: str, *arguments: object) -> DataFrame:
    """Apply a table function to each key's rows in order."""
    table = rows.asTable().partitionBy(key).orderBy(order)
    return F.udtf(function, returnType=schema)(table, *map(F.lit, arguments))
