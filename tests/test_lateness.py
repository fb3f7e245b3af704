from __future__ import annotations

import random

from conftest import records_df, tick_json

from tickwright.operators.decode import valid_ticks
from tickwright.operators.lateness import late_ticks, lateness_by_hour


def _brute(rows):
    """Late ticks by a plain scan in arrival order, keeping the running maximum event time."""
    order = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    best, late = None, {}
    for p, o, _arrival, ts in order:
        if best is not None and ts < best - 10:
            late[(p, o)] = best - ts
        best = ts if best is None else max(best, ts)
    return late


def test_late_ticks_match_a_sequential_scan(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        arrival = rnd.uniform(0, 900)
        lag = rnd.choice([0.05, 0.05, 0.05, 3, 12, 200])
        rows.append((rnd.randint(0, 2), i, arrival, arrival - lag))
    recs = records_df(spark, [(p, o, a, tick_json("S", 1.0, ts)) for p, o, a, ts in rows])
    for bucket in ("1 minute", "7 seconds", "1 hour"):
        got = {(r.partition, r.offset): r.lag_seconds for r in late_ticks(valid_ticks(recs), bucket=bucket).collect()}
        want = _brute(rows)
        assert set(got) == set(want), bucket
        assert all(abs(got[k] - want[k]) < 1e-5 for k in want)
    hours = lateness_by_hour(valid_ticks(recs)).collect()
    assert sum(h.ticks for h in hours) == 400 and sum(h.late for h in hours) == len(_brute(rows))


def test_late_ticks_exact_when_arrival_buckets_are_split(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(200):
        arrival = rnd.uniform(0, 30)
        rows.append((0, i, arrival, arrival - rnd.choice([0.01, 0.01, 11, 25])))
    recs = records_df(spark, [(p, o, a, tick_json("S", 1.0, ts)) for p, o, a, ts in rows])
    got = {(r.partition, r.offset) for r in late_ticks(valid_ticks(recs), bucket="1 hour", bucket_rows=7).collect()}
    assert got == set(_brute(rows))
