from __future__ import annotations

import random

import pytest
from conftest import at, records_df, tick_json, tick_records

from tickwright.operators.decode import valid_ticks
from tickwright.operators.windows import (
    detect_momentum,
    momentum_sweep,
    price_bars,
    window_average,
    window_price_changes,
    window_price_lists,
    window_prices,
)

# Hand-computed momentum cases: (symbol, price, event seconds), listed in arrival order.
MOMENTUM_TICKS = [
    ("UP", 100.0, 0),
    ("UP", 103.0, 29),
    ("DOWN", 97.0, 20),
    ("DOWN", 100.0, 1),
    ("EDGE", 100.0, 0),
    ("EDGE", 102.0, 10),
    ("SPIKE", 100.0, 0),
    ("SPIKE", 150.0, 10),
    ("SPIKE", 100.0, 20),
    ("ONE", 100.0, 5),
    ("ZERO", 0.0, 0),
    ("ZERO", 5.0, 5),
    ("SPLIT", 100.0, 29.999999),
    ("SPLIT", 110.0, 30),
    ("TIE", 100.0, 5),
    ("TIE", 110.0, 5),
]


@pytest.fixture(scope="module")
def ticks(spark):
    return valid_ticks(tick_records(spark, MOMENTUM_TICKS)).cache()


def test_momentum_cases(ticks):
    got = {r.symbol: r for r in detect_momentum(ticks, "30 seconds", 0.02).collect()}
    assert set(got) == {"UP", "DOWN", "TIE"}
    assert got["UP"].price_change_pct == pytest.approx(0.03)
    assert (got["DOWN"].start_price, got["DOWN"].end_price) == (100.0, 97.0)
    assert got["TIE"].price_change_pct == pytest.approx(0.10)
    assert (got["UP"].start, got["UP"].end) == (at(0).replace(tzinfo=None), at(30).replace(tzinfo=None))


def test_open_close_counts_and_lists(ticks):
    oc = {(r.symbol, r.start): r for r in window_prices(ticks, "30 seconds").collect()}
    split = sorted((k[1], v.ticks) for k, v in oc.items() if k[0] == "SPLIT")
    assert [n for _, n in split] == [1, 1]
    lists = {r.symbol: r.prices for r in window_price_lists(ticks, "30 seconds").collect() if r.symbol == "DOWN"}
    assert lists["DOWN"] == [100.0, 97.0]
    changes = {r.symbol: r.price_change_pct for r in window_price_changes(ticks).collect()}
    assert changes["ZERO"] is None and changes["ONE"] == 0.0


def test_window_average_and_bars(ticks):
    avg = {r.symbol: r for r in window_average(ticks, "30 seconds").collect()}
    assert avg["SPIKE"].sma == pytest.approx(350 / 3)
    assert avg["TIE"].price == 110.0 and avg["DOWN"].price == 97.0
    bars = {r.symbol: r for r in price_bars(ticks, "1 minute").collect()}
    s = bars["SPIKE"]
    assert (s.open, s.high, s.low, s.close, s.ticks, s.volume) == (100.0, 150.0, 100.0, 100.0, 3, 300)


def test_threshold_laws(spark):
    rnd = random.Random(7)
    rows = [(f"S{rnd.randint(0, 4)}", round(rnd.uniform(90, 110), 2), rnd.uniform(0, 600)) for _ in range(400)]
    t = valid_ticks(tick_records(spark, rows)).cache()
    counts = [detect_momentum(t, "1 minute", th).count() for th in (0.0, 0.01, 0.05, 0.1)]
    assert counts == sorted(counts, reverse=True)
    sweep = {(r.window_seconds, r.threshold): r.events for r in momentum_sweep(t).collect()}
    assert len(sweep) == 16
    assert sweep[(30, 0.02)] == detect_momentum(t, "30 seconds", 0.02).count()
    for w in (30, 60, 300, 3600):
        row = [sweep[(w, th)] for th in (0.005, 0.01, 0.02, 0.05)]
        assert row == sorted(row, reverse=True)


def test_result_ignores_input_order_and_partitioning(spark):
    rnd = random.Random(3)
    rows = [
        (0, i, 0.0, tick_json(f"S{rnd.randint(0, 3)}", round(rnd.uniform(1, 2), 2), float(rnd.randint(0, 300))))
        for i in range(300)
    ]
    a = valid_ticks(records_df(spark, rows))
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    b = valid_ticks(records_df(spark, shuffled).repartition(7))

    def key(r):
        return (r.symbol, r.start)

    assert sorted(window_prices(a).collect(), key=key) == sorted(window_prices(b).collect(), key=key)
