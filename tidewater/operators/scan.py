"""Running aggregates in arrival order, split so that no key lands in one task.

A running aggregate per key ("clicks so far for this item", "previous reading
of this sensor", "highest event time seen so far") is naturally a window
``partitionBy(key).orderBy(seq)``.  That window sorts every row of a key in a
single task, so one hot key holding a third of the table would become one
enormous task, and a global running value (no key at all) would put the whole
table in one task.

``running`` computes the same values as a two-level prefix scan:

1. rows are cut into blocks of ``block_size`` consecutive values of the first
   order column.  Because that column is unique within a key, a (key, block)
   group holds at most ``block_size`` rows, whatever the skew;
2. inside each (key, block) a window gives the running value over the block;
3. each (key, block) is reduced to one summary row, and a window over the
   (much smaller) summary table gives, per block, the value over all earlier
   blocks of the key;
4. the two are combined after a join on (key, block).

The block size balances the two levels: a block is at most ``block_size``
rows of one key (2**16 by default), and the summary table holds one row per
non-empty (key, block), so for 10**12 rows a global scan sorts about 1.5e7
summary rows in its final step.

Supported aggregates are associative: ``sum``, ``count``, ``max``, ``min``,
``last`` (latest non-null value) and ``first`` (earliest non-null value).
Frames are either all earlier rows (``inclusive=False``) or earlier rows and
the row itself (``inclusive=True``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16
# Session setting overriding the block size (rows of one key per block at most).
BLOCK_SIZE_CONF = "tidewater.scan.blockSize"
_KINDS = ("sum", "count", "max", "min", "last", "first")


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output ``name`` of ``kind`` over ``value``."""

    name: str
    kind: str
    value: Column

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")


def _block(order_col: str, block_size: int) -> Column:
    # Exact integer floor division, also for negative offsets.
    return F.expr(f"(`{order_col}` - pmod(`{order_col}`, {int(block_size)})) div {int(block_size)}")


def _within(agg: Agg, src: str, w: Window) -> Column:
    c = F.col(src)
    if agg.kind == "sum":
        return F.sum(c).over(w)
    if agg.kind == "count":
        return F.count(c).over(w)
    if agg.kind == "max":
        return F.max(c).over(w)
    if agg.kind == "min":
        return F.min(c).over(w)
    if agg.kind == "last":
        return F.last(c, ignorenulls=True).over(w)
    return F.first(c, ignorenulls=True).over(w)


def _summary(agg: Agg, src: str, order_struct: Column) -> Column:
    c = F.col(src)
    if agg.kind == "sum":
        return F.sum(c)
    if agg.kind == "count":
        return F.count(c)
    if agg.kind == "max":
        return F.max(c)
    if agg.kind == "min":
        return F.min(c)
    # Latest / earliest non-null value of the block: rows with a null value
    # get a null ordering, which max_by / min_by skip.
    key = F.when(c.isNotNull(), order_struct)
    if agg.kind == "last":
        return F.max_by(c, key)
    return F.min_by(c, key)


def _prefix(agg: Agg, col: str, w: Window) -> Column:
    c = F.col(col)
    if agg.kind in ("sum", "count"):
        return F.sum(c).over(w)
    if agg.kind == "max":
        return F.max(c).over(w)
    if agg.kind == "min":
        return F.min(c).over(w)
    if agg.kind == "last":
        return F.last(c, ignorenulls=True).over(w)
    return F.first(c, ignorenulls=True).over(w)


def _combine(agg: Agg, before: Column, within: Column) -> Column:
    if agg.kind == "count":
        return F.coalesce(before, F.lit(0)) + within
    if agg.kind == "sum":
        return F.when(before.isNull(), within).when(within.isNull(), before).otherwise(before + within)
    if agg.kind == "max":
        return F.greatest(before, within)
    if agg.kind == "min":
        return F.least(before, within)
    if agg.kind == "last":
        return F.coalesce(within, before)
    return F.coalesce(before, within)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: list[Agg],
    inclusive: bool = True,
    block_size: int | None = None,
    null_safe_keys: bool = False,
) -> DataFrame:
    """Append one column per ``Agg``: its value over the key's earlier rows.

    ``order`` must be unique within a key; its first column must be integral
    and is used to cut blocks.  ``keys`` may be empty for a global running
    value.  Keys are matched with plain equality, which lets the final join
    reuse the window's partitioning; pass ``null_safe_keys=True`` when a key
    column can hold nulls.  ``block_size`` defaults to the session setting
    ``tidewater.scan.blockSize``, else 2**16.
    """
    if block_size is None:
        block_size = int(df.sparkSession.conf.get(BLOCK_SIZE_CONF, str(DEFAULT_BLOCK_SIZE)))
    blk = "__blk"
    vals = [f"__v{i}" for i in range(len(aggs))]
    base = df.withColumn(blk, _block(order[0], block_size))
    for v, agg in zip(vals, aggs):
        base = base.withColumn(v, agg.value)

    end = Window.currentRow if inclusive else -1
    w_in = (
        Window.partitionBy(*keys, blk)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, end)
    )
    within_cols = [f"__w{i}" for i in range(len(aggs))]
    rows = base
    for wc, v, agg in zip(within_cols, vals, aggs):
        rows = rows.withColumn(wc, _within(agg, v, w_in))

    # A single integral order column keeps the summary a hash aggregate.
    order_struct = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(o) for o in order])
    sums = [f"__s{i}" for i in range(len(aggs))]
    summary = base.groupBy(*keys, blk).agg(
        *[_summary(agg, v, order_struct).alias(s) for s, v, agg in zip(sums, vals, aggs)]
    )
    w_blk = (
        Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    )
    before_cols = [f"__b{i}" for i in range(len(aggs))]
    prefix = summary.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        F.col(blk).alias("__kb"),
        *[_prefix(agg, s, w_blk).alias(b) for b, s, agg in zip(before_cols, sums, aggs)],
    )
    if null_safe_keys:
        cond = [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys]
    else:
        cond = [F.col(k) == F.col(f"__k_{k}") for k in keys]
    cond = cond + [F.col(blk) == F.col("__kb")]
    joined = rows.join(prefix, on=cond, how="left")
    out = joined
    for agg, b, wc in zip(aggs, before_cols, within_cols):
        out = out.withColumn(agg.name, _combine(agg, F.col(b), F.col(wc)))
    drop = [blk, "__kb", *vals, *within_cols, *before_cols, *[f"__k_{k}" for k in keys]]
    return out.drop(*drop)
