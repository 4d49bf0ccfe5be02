"""A scaled JVM string hash, as a native expression and as a SQL function.

``h`` is the 32-bit two's-complement polynomial hash of the string's UTF-16
code units (``h = 31 * h + unit``), the hash every JVM string carries.  The
result is ``h * factor`` in double precision, truncated toward zero and
clamped to the int range.  The code units come from the UTF-16BE encoding of
the string, so characters outside the Basic Multilingual Plane contribute
their two surrogate units, exactly as on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647


def _hash_sql(arg: str, factor: str) -> str:
    units = (
        f"transform(regexp_extract_all(hex(encode({arg}, 'UTF-16BE')), '(.{{4}})', 1), "
        "u -> CAST(conv(u, 16, 10) AS BIGINT))"
    )
    unsigned = f"aggregate({units}, CAST(0 AS BIGINT), (acc, u) -> pmod(acc * 31 + u, 4294967296))"
    signed = f"(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END)"
    scaled = f"CAST({signed} AS DOUBLE) * CAST({factor} AS DOUBLE)"
    clamped = f"greatest(least({scaled}, {float(INT_MAX)}), {float(INT_MIN)})"
    # `h` is bound with a one-element array so the hash is computed once.
    return (
        f"aggregate(array({unsigned}), CAST(NULL AS INT), "
        f"(unused, h) -> CAST({clamped} AS INT))"
    )


def scaled_string_hash(c, factor: float = 1.23) -> Column:
    """Column expression: scaled JVM hash of string column ``c``."""
    name = c if isinstance(c, str) else None
    if name is None:
        raise TypeError("pass the column name")
    return F.expr(_hash_sql(f"`{name}`", repr(float(factor))))


def register_scaled_hash(spark: SparkSession, name: str = "scaled_hash") -> str:
    """Register ``name(s STRING, factor DOUBLE) RETURNS INT`` for SQL use."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor DOUBLE) "
        f"RETURNS INT RETURN {_hash_sql('s', 'factor')}"
    )
    return name
