"""Sequential models: the stateful rules applied row by row in plain Python."""

from __future__ import annotations

import math

import pandas as pd

# "<id> temperature keeps rising", the message of the rising-temperature alert.
RISING_SUFFIX = " 温度连续上升"


def rising_alerts_model(readings: pd.DataFrame, delay: int = 5, flush: bool = True) -> pd.DataFrame:
    rows = readings.sort_values("seq")
    state: dict[str, tuple[float, int | None, int | None]] = {}
    out = []
    for seq, sid, ts, t in rows[["seq", "id", "timestamp", "temperature"]].itertuples(index=False, name=None):
        if t is None or (isinstance(t, float) and math.isnan(t)):
            continue
        prev, armed, armed_seq = state.get(sid, (0.0, None, None))
        if armed is not None and armed < ts:
            out.append((armed_seq, sid, armed))
            armed, armed_seq = None, None
        if t < prev or prev == 0.0:
            armed, armed_seq = None, None
        elif t > prev and armed is None:
            armed, armed_seq = int(ts) + delay, int(seq)
        state[sid] = (t, armed, armed_seq)
    for sid, (_, armed, armed_seq) in state.items():
        if armed is not None and flush:
            out.append((armed_seq, sid, armed))
    return pd.DataFrame(
        {
            "arm_seq": [o[0] for o in out],
            "id": [o[1] for o in out],
            "alert_time": [o[2] for o in out],
            "message": [o[1] + RISING_SUFFIX for o in out],
        }
    )


def monitoring_model(readings: pd.DataFrame, delay: int = 5) -> list[tuple]:
    """Alerts ``(seq, kind, id, temperature)`` of readings taken one after the other."""
    rows = readings[readings["temperature"].notna()].sort_values("seq")
    at = dict(zip(rows["seq"], rows["temperature"]))
    log = [(s, "rising", i, at[s]) for s, i in rising_alerts_model(rows, delay)[["arm_seq", "id"]].itertuples(index=False)]
    last: dict[str, float] = {}
    for seq, sensor, t in rows[["seq", "id", "temperature"]].itertuples(index=False):
        if t < 32.0:
            log.append((seq, "freezing", sensor, t))
        if sensor in last and abs(t - last[sensor]) > 10.0:
            log.append((seq, "jump", sensor, t))
        last[sensor] = t
    return sorted(log)


def java_string_hash(s: str) -> int:
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def scaled_hash_model(s: str, factor: float = 1.23) -> int:
    v = java_string_hash(s) * factor
    v = max(min(v, 2147483647.0), -2147483648.0)
    return int(v)


def jvm_double_text(x: float) -> str:
    """Shortest round-trip digits in JVM layout: plain for 1e-3 <= |x| < 1e7, else d.dddE<n>."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    digits, exp = _shortest_digits(abs(x))
    if 1e-3 <= abs(x) < 1e7:
        point = exp + 1
        if point <= 0:
            return sign + "0." + "0" * (-point) + digits
        if point >= len(digits):
            return sign + digits + "0" * (point - len(digits)) + ".0"
        return sign + digits[:point] + "." + digits[point:]
    mant = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mant}E{exp}"


def _shortest_digits(v: float) -> tuple[str, int]:
    s = repr(v)
    mant, _, e = s.partition("e")
    exp = int(e) if e else 0
    if "." in mant:
        ip, fp = mant.split(".")
    else:
        ip, fp = mant, ""
    digits = (ip + fp).lstrip("0")
    lead_zeros = len(ip + fp) - len((ip + fp).lstrip("0"))
    exp10 = exp + len(ip) - 1 - lead_zeros
    digits = digits.rstrip("0") or "0"
    return digits, exp10
