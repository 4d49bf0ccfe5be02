"""Events that nothing follows in time: carts without a purchase, requests without an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_followup(events: DataFrame, followups: DataFrame, keys: list[str], at: str, wait: int) -> DataFrame:
    """The distinct ``(*keys, at)`` of ``events`` with no follow-up of the same keys from ``at`` to ``at + wait``.

    ``at`` holds whole numbers.  Time is cut into spans as long as the wait, so
    only two follow-ups can matter to an event: the last one of its own span and
    the first one of the next.  Each span keeps just these two, whatever the
    number of rows of a key.
    """
    width = max(wait, 1)
    span = F.expr(f"(`{at}` - pmod(`{at}`, {width})) div {width}")
    none = F.lit(None).cast("long")
    told = F.array(
        F.struct(span.alias("span"), F.col(at).alias("own"), none.alias("next")),
        F.struct((span - 1).alias("span"), none.alias("own"), F.col(at).alias("next")),
    )
    nearest = followups.select(*keys, F.inline(told)).groupBy(*keys, "span").agg(F.max("own").alias("own"), F.min("next").alias("next"))
    waiting = events.select(*keys, at).distinct().withColumn("span", span)
    followed = (F.col("own") >= F.col(at)) | (F.col("next") <= F.col(at) + wait)
    return waiting.join(nearest, [*keys, "span"], "left").where(~F.coalesce(followed, F.lit(False))).select(*keys, at)
