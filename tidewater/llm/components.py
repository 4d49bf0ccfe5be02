"""Connected components by alternating large-star and small-star steps.

Every step is an aggregation and a join of link tables, so no component, not
even one holding a third of all nodes, ever meets in one task.  The number of
steps grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored


def spread_key(column: Column | str) -> Column:
    """A join key equal to ``column`` that is exchanged anew.

    After an aggregation by the plain column Spark would join in place, where it
    cannot split a partition that one frequent value fills.
    """
    return F.struct(column)


def _lowest(pairs: DataFrame) -> DataFrame:
    """(u, v) pairs, each with the smallest v of its u."""
    lowest = pairs.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("low"))
    return pairs.join(lowest, spread_key("u") == spread_key("of"))


def _summary(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that is not the smallest of its component.

    ``edges`` has two columns of one orderable type.  Loops, repeated edges and
    edges with a null end add nothing.
    """
    a, b = edges.columns
    links = stored(
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "links",
    )
    before = _summary(links)
    while before[0]:
        both = links.union(links.select("v", "u"))
        large = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        near = _lowest(large)
        small = near.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v")).union(near.select("u", F.col("low").alias("v")))
        links = stored(small.distinct(), "links")
        after = _summary(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
