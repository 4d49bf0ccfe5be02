"""Replaying the changes of a keyed result gives every version of it."""

from __future__ import annotations

import random

from tidewater.operators.changelog import version_changes
from tidewater.operators.running import average_changelog


def test_replay_gives_each_version(spark):
    rng = random.Random(2)
    rows = [(v, k, rng.choice([None, 1, 2]), rng.choice(["x", None])) for v in range(12) for k in "abc" if rng.random() < 0.7]
    log = version_changes(spark.createDataFrame(rows, "version int, k string, n int, s string"), ["k"], "version").collect()
    held, changes = {}, 0
    for version in range(12):
        due = sorted((r for r in log if r["version"] == version), key=lambda r: r["is_add"])
        for r in due:
            if r["is_add"]:
                assert r["k"] not in held
                held[r["k"]] = (r["n"], r["s"])
            else:
                assert held.pop(r["k"]) == (r["n"], r["s"])
        changes += len(due)
        latest = {k: (n, s) for v, k, n, s in rows if v <= version}
        assert held == latest
    assert changes == len(log) and len(log) < 2 * len(rows)


def test_average_of_odd_values(spark):
    """Missing keys are a key, missing values are skipped, and a mean that stays as it is gives nothing."""
    inf, nan = float("inf"), float("nan")
    values = {"same": [2.5, 2.5, None, 2.5], None: [1.0, None, 2.0], "none": [None], "zero": [1.0, -1.0, 0.0], "high": [1.0, inf, inf, -inf, 3.0]}
    rows = [(seq, key, v) for seq, (key, v) in enumerate((key, v) for key, some in values.items() for v in some)]
    log = average_changelog(spark.createDataFrame(rows, "seq long, id string, temperature double")).orderBy("seq", "is_add").collect()
    means = {key: [(r.is_add, repr(r.avg_temp)) for r in log if r.id == key] for key in values}

    def changes(*m: float) -> list[tuple[bool, str]]:
        return [(True, repr(m[0]))] + [side for old, new in zip(m, m[1:]) for side in ((False, repr(old)), (True, repr(new)))]

    assert means == {"same": changes(2.5), None: changes(1.0, 1.5), "none": [], "zero": changes(1.0, 0.0), "high": changes(1.0, inf, nan)}
