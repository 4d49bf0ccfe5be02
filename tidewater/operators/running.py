"""Running (one output per input row) aggregates in arrival order.

Every function here is the batch form of a keyed stateful stream operator:
the value emitted after each row equals the state the stream would hold at
that row.  They all go through the skew-safe running scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running

VALID_ACTIONS = ("show", "click")


def running_sum(
    df: DataFrame, key: str = "id", order: str = "seq", value_col: str = "temperature", time_col: str = "timestamp"
) -> DataFrame:
    """Running sum of ``value_col`` per key; other fields keep the key's first values.

    Rows with a null value are skipped; a NaN makes that and every later sum
    of the key NaN.
    """
    kept = df.select(order, key, time_col, value_col).where(F.col(value_col).isNotNull())
    out = running(
        kept,
        [key],
        [order],
        [
            Agg("first_timestamp", "first", F.col(time_col)),
            Agg("temp_sum", "sum", F.col(value_col)),
        ],
    )
    return out.select(order, key, "first_timestamp", "temp_sum")


def running_reduce(
    df: DataFrame, key: str = "id", order: str = "seq", value_col: str = "temperature", time_col: str = "timestamp",
    offset: float = 10.0,
) -> DataFrame:
    """The keyed reduce ``(first, row) -> (id, first.timestamp + 1, row.temperature + 10)``.

    The n-th row of a key gives the first row's timestamp plus ``n - 1`` and
    its own value plus ``offset``; the first row passes unchanged.  The fold
    is not associative, but its result has this closed form, which only needs
    a running count and the key's first timestamp.
    """
    out = running(
        df.select(order, key, time_col, value_col),
        [key],
        [order],
        [Agg("_n", "count", F.lit(1)), Agg("_first_ts", "first", F.col(time_col))],
    )
    first = F.col("_n") == 1
    return out.select(
        order,
        key,
        F.when(first, F.col(time_col)).otherwise(F.col("_first_ts") + F.col("_n") - 1).alias(time_col),
        F.when(first, F.col(value_col)).otherwise(F.col(value_col) + F.lit(offset)).alias(value_col),
    )


def running_transform(df: DataFrame, weight_col: str, key: str = "id", order: str = "seq", value_col: str = "temperature", time_col: str = "timestamp", offset: float = 10.0) -> DataFrame:
    """Running sum and keyed reduce (see ``running_reduce``) of each row, from one scan.

    A row counts ``weight_col`` times, so one row can stand for earlier ones: it
    holds their sum, their number and their first time.
    """
    out = running(df, [key], [order], [
        Agg("temp_sum", "sum", F.col(value_col)), Agg("_n", "sum", F.col(weight_col)), Agg("_first", "first", F.col(time_col)),
    ])
    v = F.col(value_col)
    reduced = {
        "reduced_timestamp": F.col("_first") + F.col("_n") - 1,
        "reduced_temperature": F.when(F.col("_n") == 1, v).otherwise(v + F.lit(offset)),
        weight_col: F.col("_n"),
    }
    return out.withColumns(reduced).drop(time_col, value_col, "_n", "_first")


def valid_actions(df: DataFrame, action_col: str = "action") -> DataFrame:
    """Rows whose action is exactly ``show`` or ``click``."""
    return df.where(F.col(action_col).isin(*VALID_ACTIONS))


def invalid_actions(df: DataFrame, action_col: str = "action") -> DataFrame:
    """Everything else, null actions included: the quarantine side."""
    return df.where(~F.coalesce(F.col(action_col).isin(*VALID_ACTIONS), F.lit(False)))


def first_occurrences(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """The first-arriving row of each distinct ``keys`` tuple (nulls compare equal).

    A plain aggregation with map-side combine: repeats are collapsed before the
    shuffle, so a hot key costs one row per map task.  Grouping treats -0.0 and
    0.0 (and every NaN) as one value and outputs it normalised, so floating-point
    key columns are taken from the first row itself to return it unchanged.
    """
    types = dict(df.dtypes)
    float_keys = [k for k in keys if types[k] in ("double", "float")]
    others = [c for c in df.columns if c not in keys and c != order]
    o = F.col(order)
    picked = [F.min_by(F.col(c), o).alias(f"_first_{c}") for c in float_keys + others]
    out = df.groupBy(*keys).agg(F.min(o).alias(f"_first_{order}"), *picked)
    cols = []
    for c in df.columns:
        if c in keys and c not in float_keys:
            cols.append(F.col(c))
        else:
            cols.append(F.col(f"_first_{c}").alias(c))
    return out.select(*cols)


def action_counts(df: DataFrame, *others: str) -> DataFrame:
    """``shows`` and ``clicks`` that each valid action adds to its item, after the columns ``others``."""
    counts = [(F.col("action") == kind).cast("long").alias(f"{kind}s") for kind in ("show", "click")]
    return valid_actions(df.select(*others, "action")).select(*others, *counts)


def running_click_rate(df: DataFrame, key: str = "item_id", order: str = "seq") -> DataFrame:
    """Clicks so far divided by shows so far, after each valid action of an item.

    Rows before the item's first show give no output, but their clicks still
    count later.  Nothing is de-duplicated, so the rate may exceed 1.
    """
    return click_rates_of(action_counts(df, order, key), key=key, order=order)


def click_rates_of(counts: DataFrame, *others: str, key: str = "item_id", order: str = "seq") -> DataFrame:
    """Rate so far at each row of ``shows`` and ``clicks``, beside the columns ``others``; none before the first show."""
    out = running(counts, [key], [order], [Agg("_shows", "sum", F.col("shows")), Agg("_clicks", "sum", F.col("clicks"))])
    return out.where(F.col("_shows") > 0).select(
        order, key, (F.col("_clicks").cast("double") / F.col("_shows").cast("double")).alias("rate"), *others
    )


def distinct_click_rate(df: DataFrame, key: str = "item_id", order: str = "seq") -> DataFrame:
    """Running click rate counting each (user, item, action) once: its first arrival."""
    firsts = first_occurrences(valid_actions(df.select(order, "user_id", key, "action")), ["user_id", key, "action"], order)
    return running_click_rate(firsts, key, order)


def final_click_rate(df: DataFrame, key: str = "item_id", distinct: bool = False) -> DataFrame:
    """Shows, clicks and clicks / shows per item over the whole log."""
    acts = valid_actions(df.select("user_id", key, "action"))
    if distinct:
        acts = acts.distinct()
    agg = acts.groupBy(key).agg(
        F.count_if(F.col("action") == "show").cast("bigint").alias("shows"),
        F.count_if(F.col("action") == "click").cast("bigint").alias("clicks"),
    )
    return agg.select(
        key, "shows", "clicks",
        F.try_divide(F.col("clicks").cast("double"), F.col("shows").cast("double")).alias("rate"),
    )


def top2_changelog(df: DataFrame, key: str = "id", order: str = "seq", value_col: str = "temperature", out_col: str = "temp") -> DataFrame:
    """Retract / add changelog of each key's two highest values.

    A row that changes them retracts every old rank and adds every new one.
    Null and NaN values are skipped; equal values take separate ranks.  Of a new
    value and the highest before it, the lower one is pushed down; the second
    rank is the highest value ever pushed down.
    """
    v = F.col(value_col)
    kept = df.select(order, key, value_col).where(v.isNotNull() & ~F.isnan(v))
    first = running(kept, [key], [order], [Agg("_first", "max", v)], inclusive=False)
    pushed = F.when(F.col("_first").isNotNull(), F.least(v, "_first"))
    both = running(first, [key], [order], [Agg("_second", "max", pushed)], inclusive=False)

    def rank(is_add: bool, place: int, value: Column) -> Column:
        return F.struct(F.lit(is_add).alias("is_add"), F.lit(place).alias("rank"), value.alias(out_col))

    events = F.array(
        rank(False, 1, F.col("_first")), rank(False, 2, F.col("_second")),
        rank(True, 1, F.greatest(v, "_first")), rank(True, 2, F.greatest(pushed, "_second")),
    )
    changed = both.where(F.col("_second").isNull() | (v > F.col("_second")))
    return changed.select(order, key, F.inline(F.filter(events, lambda e: e[out_col].isNotNull()))).select(
        order, "is_add", key, "rank", out_col
    )


# A value is taken apart into whole multiples of 10^12, 10^-12 and 10^-36, so that no order of
# additions rounds.  Larger values than this, infinities and NaN are summed as they are.
PART_DIGITS = (-12, 12, 36)
LARGEST_PART = 1e37


def _scaled(c: Column, digits: int) -> Column:
    return c * F.lit(10.0**digits) if digits > 0 else c / F.lit(10.0**-digits)


def whole_parts(v: Column) -> list[Column]:
    """How many of each unit of ``PART_DIGITS`` a value has; null for none."""
    parts, rest = [], F.when(F.abs(v) < F.lit(LARGEST_PART), v)
    for digits in PART_DIGITS:
        count = F.rint(_scaled(rest, digits))
        parts.append(F.when(count != 0, count.cast("decimal(26,0)")))
        rest = rest - _scaled(count, -digits)
    return parts


def _mean(parts: list[Column], others: Column, n: Column) -> Column:
    """Mean of ``n`` values from the sums of their parts; most values have one part, and the others need no division."""
    shares = [F.coalesce(_scaled((part / n).cast("double"), -digits), F.lit(0.0)) for part, digits in zip(parts, PART_DIGITS)]
    mean = shares[0] + shares[1] + shares[2]
    return F.when(others.isNull(), mean).otherwise(mean + others / n)


def _plus(total: Column, more: Column) -> Column:
    """Sum of two columns, either of which may be null for nothing."""
    return F.when(total.isNull(), more).when(more.isNull(), total).otherwise(total + more)


def average_changelog(
    df: DataFrame, key: str = "id", order: str = "seq", value_col: str = "temperature", out_col: str = "avg_temp"
) -> DataFrame:
    """Retract / add changelog of a per-key running mean.

    The first kept row of a key adds its mean; a later row whose mean differs
    from the previous one retracts the old mean and adds the new one, both
    under the row's ``seq``.  An unchanged mean (NaN after NaN included) emits
    nothing.  Values are summed exactly, see ``PART_DIGITS``, so a constant
    value gives one mean and each retraction equals the mean added before it.
    """
    v = F.col(value_col)
    kept = df.select(order, key, value_col).where(v.isNotNull())
    values = {f"_part{i}": part for i, part in enumerate(whole_parts(v))} | {"_others": F.when(~(F.abs(v) < F.lit(LARGEST_PART)), v)}
    # Taken apart once, before the scan reads the parts twice.
    apart = kept.select("*", *[part.alias(f"{name}_own") for name, part in values.items()])
    sums = [Agg(name, "sum", F.col(f"{name}_own")) for name in values]
    sc = running(apart, [key], [order], [*sums, Agg("_n", "count", v)], inclusive=False)
    before = [F.col(name) for name in values]
    now = [_plus(F.col(name), F.col(f"{name}_own")) for name in values]
    new, old = F.col("_new"), F.col("_old")
    means = sc.select(
        order, key, _mean(now[:-1], now[-1], F.col("_n") + 1).alias("_new"),
        F.when(F.col("_n") > 0, _mean(before[:-1], before[-1], F.col("_n"))).alias("_old"),
    )
    add, retract = (F.struct(F.lit(is_add).alias("is_add"), mean.alias("v")) for is_add, mean in ((True, new), (False, old)))
    # Rows without a change are left out here: a filter would work out both means once more.
    events = F.when(old.isNull(), F.array(add)).when(~old.eqNullSafe(new), F.array(retract, add))
    return means.select(order, key, F.inline(events)).select(
        order, "is_add", key, F.col("v").alias(out_col)
    )
