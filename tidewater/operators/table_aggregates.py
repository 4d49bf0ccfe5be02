"""User-defined aggregates that give several rows per key.

A user says how to take values into a state, how to merge two states and which
rows a state gives.  Every task reduces its own rows of a key to one state, and
only states are shuffled, so a key with a third of all rows is worked on by all
tasks.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task passes its states on when it holds those of so many keys.
KEYS_HELD = 10_000


class TableAggregate(ABC):
    """A rule that turns the values of a key into rows.

    The result must not depend on the order of values, nor on how they are dealt
    into states.  States must be picklable.
    """

    @abstractmethod
    def accumulate(self, values: np.ndarray) -> Any:
        """State of some values of a key, at least one."""

    @abstractmethod
    def merge(self, one: Any, other: Any) -> Any:
        """State of the values of both."""

    @abstractmethod
    def emit(self, state: Any) -> Iterable[tuple]:
        """Result rows of a key, without the key."""


class TopValues(TableAggregate):
    """The ``k`` highest values as ``(rank, value)``; equal values take separate ranks."""

    def __init__(self, k: int = 2) -> None:
        self.k = k

    def accumulate(self, values: np.ndarray) -> np.ndarray:
        return np.sort(values)[-self.k :]

    def merge(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return self.accumulate(np.concatenate([one, other]))

    def emit(self, state: np.ndarray) -> Iterable[tuple]:
        return enumerate(state[::-1].tolist(), 1)


class Quantiles(TableAggregate):
    """For each percentage, the lowest value that at least so many percent of the values don't exceed.

    Exact: the state counts each different value, of which measurements with a
    fixed number of digits have few, however many rows there are.
    """

    def __init__(self, percents: Sequence[int]) -> None:
        self.percents = percents

    def accumulate(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(values, return_counts=True)

    def merge(self, one: tuple, other: tuple) -> tuple[np.ndarray, np.ndarray]:
        values, place = np.unique(np.concatenate([one[0], other[0]]), return_inverse=True)
        counts = np.zeros(len(values), np.int64)
        np.add.at(counts, place, np.concatenate([one[1], other[1]]))
        return values, counts

    def emit(self, state: tuple) -> Iterable[tuple]:
        values, counts = state
        upto = np.cumsum(counts)
        return [(p, values[np.searchsorted(upto * 100, p * upto[-1])].item()) for p in self.percents]


def table_aggregate(df: DataFrame, key: str, value_col: str, aggregate: TableAggregate, columns: str) -> DataFrame:
    """Rows ``(key, *columns)`` that ``aggregate`` gives for each key's non-null, non-NaN values.

    ``columns`` declares what ``emit`` gives.  A key without such values gives no
    row; null keys form a key of their own.
    """
    key_type = dict(df.dtypes)[key]

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[Any, Any] = {}
        for pdf in batches:
            for name, values in pdf.groupby("key", dropna=False)["value"]:
                name = None if pd.isna(name) else name
                own = aggregate.accumulate(values.to_numpy())
                states[name] = aggregate.merge(states[name], own) if name in states else own
            if len(states) >= KEYS_HELD:
                yield frame(states)
                states = {}
        yield frame(states)

    def frame(states: dict[Any, Any]) -> pd.DataFrame:
        return pd.DataFrame({"key": list(states), "state": [pickle.dumps(s) for s in states.values()]})

    def merge_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """States come key by key; only the merged one of the present key is held."""
        state, present = None, None
        for pdf in batches:
            rows = []
            for name, part in zip(pdf["key"].astype(object).where(pdf["key"].notna(), None), pdf["state"]):
                part = pickle.loads(part)
                if state is not None and name == present:
                    state = aggregate.merge(state, part)
                    continue
                if state is not None:
                    rows += [(present, *row) for row in aggregate.emit(state)]
                state, present = part, name
            yield pd.DataFrame(rows, columns=names)
        if state is not None:
            yield pd.DataFrame([(present, *row) for row in aggregate.emit(state)], columns=names)

    v = F.col(value_col)
    kept = df.select(F.col(key).alias("key"), v.alias("value")).where(v.isNotNull() & ~F.isnan(v))
    schema = f"`{key}` {key_type}, {columns}"
    names = [f.name for f in df.sparkSession.createDataFrame([], schema).schema]
    states = kept.mapInPandas(reduce_rows, f"key {key_type}, state binary")
    return states.repartition("key").sortWithinPartitions("key").mapInPandas(merge_states, schema)
