"""Stateful processors for keyed running jobs on streams.

Each processor keeps one small state per key (the last temperature, the sum and
count of a mean) and, per micro-batch, sorts the key's new
rows by arrival order and computes its outputs with vectorised pandas code.
Rows arrive in arrival order across micro-batches, so the stream gives the
same rows as the batch job over the same input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.operators.running import LARGEST_PART, PART_DIGITS

JUMP_SCHEMA = "seq BIGINT, id STRING, prev_temperature DOUBLE, temperature DOUBLE"


def _concat(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = list(rows)
    return frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)


class JumpAlertProcessor(StatefulProcessor):
    """Alerts when a value differs from the key's previous kept value by more than a threshold."""

    def __init__(self, threshold: float = 10.0, initial: float | None = None):
        self.threshold = threshold
        self.initial = initial

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "value DOUBLE")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _concat(rows)
        t = pdf["temperature"].to_numpy(dtype="float64")
        pdf = pdf[~np.isnan(t)].sort_values("seq")
        if pdf.empty:
            return
        vals = pdf["temperature"].to_numpy(dtype="float64")
        before = self.last.get()[0] if self.last.exists() else self.initial
        prev = np.concatenate([[np.nan if before is None else before], vals[:-1]])
        diff = np.abs(vals - prev)
        hit = ~np.isnan(prev) & ~np.isnan(diff) & (diff > self.threshold)
        self.last.update((float(vals[-1]),))
        if hit.any():
            yield pd.DataFrame(
                {
                    "seq": pdf["seq"].to_numpy()[hit],
                    "id": pdf["id"].to_numpy()[hit],
                    "prev_temperature": prev[hit],
                    "temperature": vals[hit],
                }
            )

    def close(self) -> None:
        pass


RISING_SCHEMA = "arm_seq BIGINT, id STRING, alert_time BIGINT, message STRING"


class RisingAlertProcessor(StatefulProcessor):
    """Rising-temperature alerts with event-time deadlines kept as state.

    State per sensor: the previous kept value, the armed deadline and the
    arrival offset of the row that armed it.  A deadline fires when a later
    reading of the sensor is past it; a deadline still armed when the input
    ends stays in the state until a later reading arrives (the batch job
    ``operators.alerts.rising_alerts`` fires it at the end of its input).
    """

    def __init__(self, delay: int = 5, suffix: str = " 温度连续上升"):
        self.delay = int(delay)
        self.suffix = suffix

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("rising", "prev DOUBLE, armed BIGINT, armed_seq BIGINT")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _concat(rows)
        t = pdf["temperature"].to_numpy(dtype="float64")
        pdf = pdf[~np.isnan(t)].sort_values("seq")
        if pdf.empty:
            return
        prev, armed, armed_seq = self.state.get() if self.state.exists() else (0.0, None, None)
        out_seq, out_time = [], []
        for seq, ts, v in zip(pdf["seq"].to_numpy(), pdf["timestamp"].to_numpy(), pdf["temperature"].to_numpy()):
            if armed is not None and armed < ts:
                out_seq.append(armed_seq)
                out_time.append(armed)
                armed, armed_seq = None, None
            if v < prev or prev == 0.0:
                armed, armed_seq = None, None
            elif v > prev and armed is None:
                armed, armed_seq = int(ts) + self.delay, int(seq)
            prev = float(v)
        self.state.update((prev, armed, armed_seq))
        if out_seq:
            sid = key[0]
            yield pd.DataFrame(
                {
                    "arm_seq": np.array(out_seq, dtype="int64"),
                    "id": [sid] * len(out_seq),
                    "alert_time": np.array(out_time, dtype="int64"),
                    "message": [sid + self.suffix] * len(out_seq),
                }
            )

    def close(self) -> None:
        pass


# The processor also returns ``avg_is_nan``: a NaN leaving a pandas function
# arrives as null, so the flag lets the caller restore it.
CHANGELOG_SCHEMA = "seq BIGINT, is_add BOOLEAN, id STRING, avg_temp DOUBLE, avg_is_nan BOOLEAN"


def _units(value: float) -> int:
    """A value in whole multiples of the smallest unit of ``PART_DIGITS``, taken apart unit by unit."""
    total, smallest = 0, PART_DIGITS[-1]
    for digits in PART_DIGITS:
        scale = 10.0 ** abs(digits)
        count = round(value * scale if digits > 0 else value / scale)
        total += count * 10 ** (smallest - digits)
        value -= count / scale if digits > 0 else count * scale
    return total


class MeanChangelogProcessor(StatefulProcessor):
    """Retract / add changelog of a per-key running mean.

    State per key: the running sum and count.  The first value of a key adds
    its mean; a value that changes the mean retracts the old mean and adds the
    new one; an unchanged mean (NaN after NaN included) emits nothing.  Sums are
    exact as in the batch job: whole multiples of its smallest unit, kept as text.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", "units STRING, others DOUBLE, n BIGINT")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _concat(rows).sort_values("seq")
        if pdf.empty:
            return
        units0, others0, n0 = self.acc.get() if self.acc.exists() else ("0", 0.0, 0)
        vals = pdf["temperature"].to_numpy(dtype="float64")
        small = np.abs(vals) < LARGEST_PART
        units = int(units0) + np.cumsum([_units(v) for v in np.where(small, vals, 0.0).tolist()], dtype=object)
        others = others0 + np.cumsum(np.where(small, 0.0, vals))
        counts = n0 + np.arange(1, len(vals) + 1)
        whole = 10 ** PART_DIGITS[-1]
        new = np.array([u / (n * whole) for u, n in zip(units, counts.tolist())]) + others / counts
        old = np.concatenate([[int(units0) / (n0 * whole) + others0 / n0 if n0 else np.nan], new[:-1]])
        first = counts == 1
        same = (old == new) | (np.isnan(old) & np.isnan(new))
        changed = ~first & ~same
        self.acc.update((str(units[-1]), float(others[-1]), int(counts[-1])))
        seqs = pdf["seq"].to_numpy()
        sid = key[0]
        adds = first | changed
        avg = np.concatenate([old[changed], new[adds]])
        out = pd.DataFrame(
            {
                "seq": np.concatenate([seqs[changed], seqs[adds]]),
                "is_add": np.concatenate([np.zeros(changed.sum(), dtype=bool), np.ones(adds.sum(), dtype=bool)]),
                "id": sid,
                "avg_temp": avg,
                "avg_is_nan": np.isnan(avg),
            }
        )
        if len(out):
            yield out

    def close(self) -> None:
        pass
