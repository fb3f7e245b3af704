"""Approximate jobs stay within their stated error bounds on stored data."""

from __future__ import annotations

import math

import pytest
from conftest import data_root
from oracle import duck

from tickwright.plans import history, reference_sql, runs


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data(request):
    root = data_root(request.param)
    return root, duck(root)


def test_latency_percentiles_rank_law(spark, data):
    root, con = data
    sql = reference_sql("backtest_summary").split("rated AS")[0].rstrip().rstrip(",")
    rows = con.execute(sql + "\nSELECT processor, 1000.0 * seconds / messages FROM batches WHERE messages > 0").fetchall()
    lat = {}
    for p, ms in rows:
        lat.setdefault(p, []).append(ms)
    got = runs.latency_percentiles(spark, root).collect()
    assert {r.processor for r in got} == set(lat)
    for r in got:
        xs = sorted(lat[r.processor])
        n = len(xs)
        assert r.batches == n and r.p50_ms <= r.p95_ms <= r.p99_ms
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(xs) if math.isclose(x, v, rel_tol=1e-9)]
            assert any(abs(k - math.ceil(q * n)) <= 0.01 * n for k in ranks)


def test_weekly_profiles_within_bounds(spark, data):
    root, con = data
    ticks = reference_sql("market_index").split("members AS")[0].rstrip().rstrip(",")
    rows = con.execute(ticks + "\nSELECT symbol, CAST(arrival AS DATE), ts, epoch_us(arrival) - epoch_us(ts) FROM ticks").fetchall()
    got = history.trailing_week_profile(spark, root).collect()
    assert {(r.symbol, r.day) for r in got} == {(s, d) for s, d, *_ in rows} and len(got) == len({(r.symbol, r.day) for r in got})
    of_symbol = {}
    for symbol, day, ts, delay in rows:
        of_symbol.setdefault(symbol, []).append((day, ts, delay / 1e6))
    for r in got:
        week = [(ts, delay) for day, ts, delay in of_symbol[r.symbol] if 0 <= (r.day - day).days < 7]
        unique = len({ts for ts, _ in week})
        assert r.ticks == len(week) and abs(r.approx_unique - unique) <= (2 if unique < 40 else 0.05 * unique)
        for q, v in ((0.5, r.p50_delay), (0.95, r.p95_delay), (0.99, r.p99_delay)):
            assert sum(d < v for _, d in week) <= (q + 0.01) * len(week) + 1
            assert sum(d <= v for _, d in week) >= (q - 0.01) * len(week) - 1
