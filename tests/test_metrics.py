from __future__ import annotations

import json

import pytest
from conftest import at

from tickwright.operators.metrics import (
    batch_rates,
    compare_processors,
    latency_percentiles,
    processor_capacity,
    rollup_batches,
    summarize_runs,
    take_until_empty,
)
from tickwright.operators.progress import late_drops, progress_table, state_usage, watermark_lag

BATCHES = [(0, 100, 0.5), (1, 300, 0.5), (2, 0, 0.0), (3, 50, 1.0)]


@pytest.fixture
def batches(spark):
    rows = [(1, "p", b, m, s) for b, m, s in BATCHES]
    return spark.createDataFrame(rows, "run_id long, processor string, batch_id long, messages long, seconds double")


def test_batch_rates(batches):
    got = {r.batch_id: (r.latency, r.throughput) for r in batch_rates(batches).collect()}
    assert got[0] == (0.005, 200.0) and got[2] == (0.0, 0.0)
    assert got[1][0] == pytest.approx(1 / 600) and got[3] == (0.02, 50.0)


def test_performance_rollup_stops_at_first_empty(batches):
    taken = take_until_empty(batches, 10)
    assert sorted(r.batch_id for r in taken.collect()) == [0, 1, 2]
    r = rollup_batches(taken).first()
    assert (r.batches, r.messages, r.seconds, r.latency, r.throughput) == (3, 400, 1.0, 0.0025, 400.0)
    assert r.batch_sizes == [100, 300] and r.batch_seconds == [0.5, 0.5]


def test_take_until_empty_bounds_hot_group(spark):
    rows = [(1, "hot", b, 10, 0.1) for b in range(5000)] + [(2, "cold", b, 0 if b == 1 else 5, 0.1) for b in range(3)]
    df = spark.createDataFrame(rows, "run_id long, processor string, batch_id long, messages long, seconds double")
    got = {}
    for r in take_until_empty(df, 10).collect():
        got.setdefault(r.processor, []).append(r.batch_id)
    assert sorted(got["hot"]) == list(range(10)) and sorted(got["cold"]) == [0, 1]


def test_run_summary(spark, batches):
    runs = spark.createDataFrame(
        [(1, "p", at(0), at(10), 500), (1, "idle", at(0), None, 0)],
        "run_id long, processor string, start_time timestamp, end_time timestamp, produced long",
    )
    s = {r.processor: r for r in summarize_runs(runs, batch_rates(batches)).collect()}
    p = s["p"]
    assert (p.batches, p.total_messages, p.capture_rate, p.duration_seconds) == (4, 450, 90.0, 10.0)
    assert p.avg_latency_ms == pytest.approx(1000 * (0.005 + 1 / 600 + 0 + 0.02) / 4)
    assert p.avg_throughput == pytest.approx(212.5)
    idle = s["idle"]
    assert (idle.batches, idle.avg_throughput, idle.capture_rate, idle.duration_seconds) == (0, None, None, None)
    ranks = {r.processor: (r.rank, r.ratio_to_best) for r in compare_processors(summarize_runs(runs, batch_rates(batches))).collect()}
    assert ranks == {"p": (1, 1.0), "idle": (2, None)}


def _report(batch, rows, ms, dropped=0, run="r1", event=True):
    rep = {
        "id": "q",
        "runId": run,
        "name": "stream_momentum",
        "timestamp": "2026-03-04T00:40:42.792Z",
        "batchId": batch,
        "numInputRows": rows,
        "durationMs": {"triggerExecution": ms},
        "stateOperators": [{"numRowsTotal": 10 + batch, "memoryUsedBytes": 1000, "numRowsDroppedByWatermark": dropped}],
    }
    if event:
        rep["eventTime"] = {"max": "2026-03-05T13:44:54.507Z", "watermark": "2026-03-05T13:44:44.507Z"}
    return json.dumps(rep)


def test_progress_table(spark):
    rows = [
        (1, "stream_momentum", at(0), _report(0, 41, 910)),
        (1, "stream_momentum", at(1), _report(0, 41, 910)),
        (1, "stream_momentum", at(2), _report(1, 0, 0, event=False)),
        (1, "stream_momentum", at(3), _report(2, 10, 500, dropped=3)),
        (1, "stream_momentum", at(4), None),
    ]
    log = spark.createDataFrame(rows, "run_id long, processor string, polled_at timestamp, progress string")
    p = progress_table(log).cache()
    got = {r.batch_id: (r.messages, r.seconds, r.latency, r.throughput, r.dropped_late) for r in p.collect()}
    assert got[0] == (41, 0.91, 0.91 / 41, 41 / 0.91, 0)
    assert got[1] == (0, 0.0, 0.0, 0.0, 0) and got[2][4] == 3
    d = late_drops(p).first()
    assert (d.batches, d.batches_with_drops, d.dropped_late, d.messages) == (3, 1, 3, 51)
    assert state_usage(p).first().max_state_rows == 12
    lag = watermark_lag(p).collect()
    assert len(lag) == 2 and all(r.lag_seconds == 10.0 for r in lag)


def test_latency_percentiles_rank_law(spark):
    rows = [(1, "p", b, 1 + b % 7, 0.001 * (b + 1)) for b in range(500)] + [(1, "p", 999, 0, 0.0)]
    df = spark.createDataFrame(rows, "run_id long, processor string, batch_id long, messages long, seconds double")
    r = latency_percentiles(df).first()
    lat = sorted(1000 * s / m for _, _, _, m, s in rows if m > 0)
    assert r.batches == 500
    for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
        rank = lat.index(v) + 1
        assert abs(rank - -(-q * 500 // 1)) <= 0.01 * 500
    assert r.p50_ms <= r.p95_ms <= r.p99_ms


def test_processor_capacity(spark):
    rows = [("line", 100, 0.3), ("line", 200, 0.4), ("line", 0, 9.0), ("line", 50, 0.0), ("line", 50, float("nan")), ("line", 50, float("inf"))]
    rows += [("slow", 10, 2.0), ("slow", 20, 3.0), ("same", 5, 0.1), ("same", 5, 0.2), ("falling", 1, 0.2), ("falling", 2, 0.1), ("idle", 0, 0.1)]
    got = {r.processor: r[1:] for r in processor_capacity(spark.createDataFrame(rows, "processor string, messages long, seconds double")).collect()}
    assert got.keys() == {"line", "slow", "same", "falling"}
    assert got["line"] == pytest.approx((2, 0.2, 0.001, 800.0))
    assert got["slow"] == pytest.approx((2, 1.0, 0.1, 0.0)) and got["same"] == (2, None, None, None)
    assert got["falling"][:1] + got["falling"][3:] == (2, None)
