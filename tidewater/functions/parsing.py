"""Parsing raw ``id,timestamp,temperature`` reading messages.

The messages come off a topic as text and are dirty.  A message is valid when

* the text is not null and, split at each comma with trailing empty fields
  dropped, has at least three fields (fields after the third are ignored);
* the timestamp is an optional sign and decimal digits that fit a signed
  64-bit integer (13-digit millisecond values are kept as given);
* the temperature is a decimal number with optional sign, point and exponent,
  or ``NaN`` / ``Infinity`` with an optional sign.

The trimmed rule strips characters at or below U+0020 around each of the
first three fields; the untrimmed rule keeps the id as is and requires a bare
timestamp, trimming only the temperature.

The parse is one struct-valued expression.  Intermediate values (the split
fields, the trimmed texts) are bound once with ``let``, so the optimizer can
not copy the whole parse into every predicate that reads one of its fields;
``parsed_rows`` keeps or drops rows through a generator, which filters are not
pushed beneath, so each message is parsed exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.strings import java_split, java_trim

INTEGER_TEXT = "^[+-]?[0-9]+\\z"
DECIMAL_TEXT = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"

PARSED_FIELDS = ("id", "timestamp", "temperature", "valid")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``."""
    return F.get(F.transform(F.array(value), body), 0)


def parse_long(text: Column) -> Column:
    """Bare signed decimal integer fitting 64 bits, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Decimal number, or exactly NaN, Infinity or -Infinity, else null."""
    return (
        F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
        .when(text == "NaN", F.lit(float("nan")))
        .when(text == "Infinity", F.lit(float("inf")))
        .when(text == "-Infinity", F.lit(float("-inf")))
    )


def _message(value: Column, trim_id_and_time: bool) -> Column:
    def fields(parts: Column) -> Column:
        shape = value.isNotNull() & (F.size(parts) >= 3)
        id_text = F.get(parts, 0)
        ts_text = F.get(parts, 1)
        if trim_id_and_time:
            id_text, ts_text = java_trim(id_text), java_trim(ts_text)
        texts = F.struct(
            shape.alias("shape"),
            F.when(shape, id_text).alias("id"),
            F.when(shape, ts_text).alias("ts"),
            F.when(shape, java_trim(F.get(parts, 2))).alias("t"),
        )
        return let(texts, typed)

    def typed(t: Column) -> Column:
        values = F.struct(
            t["shape"].alias("shape"),
            t["id"].alias("id"),
            parse_long(t["ts"]).alias("timestamp"),
            parse_double(t["t"]).alias("temperature"),
        )
        return let(values, checked)

    def checked(v: Column) -> Column:
        valid = F.coalesce(v["shape"] & v["timestamp"].isNotNull() & v["temperature"].isNotNull(), F.lit(False))
        return F.struct(v["id"].alias("id"), v["timestamp"].alias("timestamp"), v["temperature"].alias("temperature"), valid.alias("valid"))

    return let(java_split(value, ","), fields)


def reading_message(value: Column) -> Column:
    """Struct ``(id, timestamp, temperature, valid)`` by the trimmed rule."""
    return _message(value, True)


def untrimmed_message(value: Column) -> Column:
    """Struct ``(id, timestamp, temperature, valid)``: id and time not trimmed."""
    return _message(value, False)


def parse_reading_message(df: DataFrame, value_col: str = "value") -> DataFrame:
    """``df`` plus ``id``, ``timestamp``, ``temperature`` and ``valid`` (trimmed rule)."""
    return _with_fields(df, reading_message(F.col(value_col)))


def parse_untrimmed_message(df: DataFrame, value_col: str = "value") -> DataFrame:
    """``df`` plus ``id``, ``timestamp``, ``temperature`` and ``valid`` (untrimmed rule)."""
    return _with_fields(df, untrimmed_message(F.col(value_col)))


def _with_fields(df: DataFrame, parsed: Column) -> DataFrame:
    others = [F.col(c) for c in df.columns if c not in PARSED_FIELDS]
    return df.select(*others, F.inline(F.array(parsed)))


def parsed_rows(df: DataFrame, valid: bool | None = True, value_col: str = "value", trimmed: bool = True) -> DataFrame:
    """Only the valid (or only the invalid, or with None all) messages, each parsed once."""
    parsed = (reading_message if trimmed else untrimmed_message)(F.col(value_col))
    keep = F.array(parsed)
    if valid is not None:
        keep = F.filter(keep, lambda p: p["valid"] if valid else ~p["valid"])
    others = [F.col(c) for c in df.columns if c not in PARSED_FIELDS]
    return df.select(*others, F.inline(keep))


def _typed(text: Column, data_type) -> Column:
    from pyspark.sql import types as T

    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(data_type.simpleString()))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return parse_double(text).cast(data_type.simpleString())
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type.simpleString())


def delimited_record(value: Column, schema: str, sep: str = ",", trim: bool = True) -> Column:
    """Struct of the typed fields of ``schema`` plus ``valid``, from one delimited line.

    JVM split rules (trailing empty fields dropped, extra fields ignored); each
    field optionally trimmed of characters at or below U+0020; numbers must be
    plain decimal text.  A line is valid when it has enough fields and every
    field converts; string fields are taken as they are.
    """
    from pyspark.sql.types import StructType

    fields = StructType.fromDDL(schema).fields
    n = len(fields)

    def texts(parts: Column) -> Column:
        shape = value.isNotNull() & (F.size(parts) >= n)
        cols = []
        for i, f in enumerate(fields):
            t = F.get(parts, i)
            cols.append(F.when(shape, java_trim(t) if trim else t).alias(f.name))
        return let(F.struct(shape.alias("_shape"), *cols), typed)

    def typed(t: Column) -> Column:
        cols = [_typed(t[f.name], f.dataType).alias(f.name) for f in fields]
        return let(F.struct(t["_shape"].alias("_shape"), *cols), checked)

    def checked(v: Column) -> Column:
        ok = v["_shape"]
        for f in fields:
            ok = ok & v[f.name].isNotNull()
        return F.struct(*[v[f.name].alias(f.name) for f in fields], F.coalesce(ok, F.lit(False)).alias("valid"))

    return let(java_split(value, sep), texts)


def parse_delimited(
    df: DataFrame, schema: str, value_col: str = "value", sep: str = ",", trim: bool = True, on_error: str = "quarantine"
):
    """Typed records from delimited text lines, with a choice of what bad lines do.

    ``on_error``: ``"quarantine"`` returns ``(records, rejects)`` where rejects
    are the input rows unchanged; ``"drop"`` returns the records only;
    ``"fail"`` returns the records and makes the job fail on the first bad line.
    """
    from pyspark.sql.types import StructType

    names = [f.name for f in StructType.fromDDL(schema).fields]
    record = delimited_record(F.col(value_col), schema, sep, trim)
    others = [F.col(c) for c in df.columns if c != value_col and c not in names]
    if on_error == "fail":
        checked = F.when(
            record["valid"], record
        ).otherwise(F.raise_error(F.concat(F.lit("unparseable line: "), F.coalesce(F.col(value_col), F.lit("null")))))
        return df.select(*others, checked.alias("_r")).select(*others, *[F.col(f"_r.{n}") for n in names])
    keep = F.filter(F.array(record), lambda r: r["valid"])
    records = df.select(*others, F.inline(keep)).drop("valid")
    if on_error == "drop":
        return records
    if on_error != "quarantine":
        raise ValueError(f"on_error must be quarantine, drop or fail, not {on_error!r}")
    bad = F.filter(F.array(record), lambda r: ~r["valid"])
    rejects = df.select("*", F.size(bad).alias("_bad")).where(F.col("_bad") > 0).drop("_bad")
    return records, rejects
