"""Trades after momentum events, the market index and live against full events, on small feeds worked out by hand."""

from __future__ import annotations

import random

import pytest
from conftest import at, records_df, tick_json, tick_records
from pyspark.sql import functions as F

from tickwright.operators.decode import valid_ticks
from tickwright.operators.lateness import reconcile_events
from tickwright.operators.market import market_index
from tickwright.operators.trades import equity_curve, momentum_trades, next_ticks, walk_forward
from tickwright.operators.windows import detect_momentum


def naive(seconds):
    return at(seconds).replace(tzinfo=None)


@pytest.mark.parametrize("cut", [{}, {"bucket": "10 seconds"}, {"bucket": "1 hour", "bucket_rows": 3}])
def test_next_ticks_match_a_plain_search(spark, cut):
    rnd = random.Random(3)
    ticks = [(rnd.choice("AAAB"), float(k), rnd.randrange(200)) for k in range(120)]
    wanted = [(s, k, at(rnd.randrange(-10, 260))) for k in range(40) for s in "ABC"] + [("A", 99, None)]
    requests = spark.createDataFrame(wanted, "symbol string, n int, at timestamp")
    found = next_ticks(requests, valid_ticks(tick_records(spark, ticks)), F.col("at"), "tick", **cut).collect()
    assert len(found) == len(wanted)
    for r in found:
        after = [(second, k) for k, (s, _, second) in enumerate(ticks) if r.at is not None and s == r.symbol and naive(second) >= r.at]
        assert (None if r.tick is None else (r.tick.ts, r.tick.price)) == ((naive(min(after)[0]), float(min(after)[1])) if after else None)


def test_momentum_trades(spark):
    day = 86_400
    ticks = [
        # A rises: bought at the first tick from second 40 on, sold at the first one five minutes after that.
        ("A", 100.0, 0), ("A", 110.0, 29), ("A", 999.0, 39.9), ("A", 0.0, 40), ("A", 110.0, 41), ("A", 1.0, 340), ("A", 121.0, 341),
        # B falls and is sold, but does not tick again after five minutes.
        ("B", 100.0, 0), ("B", 90.0, 1), ("B", 80.0, 50),
        # C falls and is sold; the price falls further, which is a gain.
        ("C", 10.0, 0), ("C", 5.0, 1), ("C", 4.0, 45), ("C", 3.0, 1000),
        # D rises shortly before midnight; its next tick is on another date.
        ("D", 1.0, day - 30), ("D", 2.0, day - 1), ("D", 3.0, day + 10),
    ]
    prices = valid_ticks(tick_records(spark, ticks))
    got = {(r.symbol, r.start): tuple(r)[2:] for r in momentum_trades(detect_momentum(prices, "30 seconds", 0.02), prices, bucket="1 minute").collect()}
    assert got[("A", naive(0))] == ("buy", naive(41), 110.0, naive(341), 121.0, pytest.approx(0.1))
    assert got[("B", naive(0))] == ("sell", naive(50), 80.0, None, None, None)
    assert got[("C", naive(0))] == ("sell", naive(45), 4.0, naive(1000), 3.0, pytest.approx(0.25))
    assert got[("D", naive(day - 30))] == ("buy", None, None, None, None, None)


def test_equity_curve(spark):
    ticks = [
        # A is bought at 110, rises to 121, and is sold at 99 after a quiet time.
        ("A", 100.0, 0), ("A", 110.0, 29), ("A", 110.0, 41), ("A", 121.0, 100), ("A", 99.0, 341),
        # B is sold short at 80 and never bought back: it keeps its date's last price, whatever comes the next day.
        ("B", 100.0, 0), ("B", 90.0, 1), ("B", 80.0, 50), ("B", 60.0, 100), ("B", 10.0, 86_400),
    ]
    prices = valid_ticks(tick_records(spark, ticks))
    made = momentum_trades(detect_momentum(prices, "30 seconds", 0.02), prices)
    got = [tuple(r) for r in equity_curve(made, prices).orderBy("minute").collect()]
    near = pytest.approx
    assert got == [
        (naive(0), near(0.0), 2, near(0.0)),
        (naive(60), near(0.35), 2, near(0.35)),
        (naive(300), near(0.15), 1, near(0.35)),
        (naive(86_400), near(0.15), 1, near(0.35)),
    ]


def test_settings_are_chosen_by_earlier_dates(spark):
    day = 86_400
    ticks = [
        # 30-second windows lose a tenth on the first date, and no other window's trade is closed.
        ("A", 100.0, 0), ("A", 110.0, 29), ("A", 110.0, 41), ("A", 121.0, 100), ("A", 99.0, 341),
        # So the next shorter window without a loss trades the second date, and gains a fifth.
        ("A", 100.0, day), ("A", 110.0, day + 45), ("A", 110.0, day + 70), ("A", 132.0, day + 370),
        ("A", 100.0, 2 * day),
    ]
    first, *rest = sorted(tuple(r) for r in walk_forward(valid_ticks(tick_records(spark, ticks))).collect())
    assert first == (at(0).date(), None, None, None, None)
    assert rest == [(at(day).date(), 60, 0.005, 1, pytest.approx(0.2)), (at(2 * day).date(), 60, 0.005, 0, 0.0)]


def test_market_index(spark):
    book = spark.createDataFrame([("A", 100.0), ("B", 10.0), ("never", 5.0), ("free", 0.0), ("odd", float("nan"))], "symbol string, start_price double")
    day = 86_400
    ticks = [("A", 300.0, 5), ("A", 110.0, 10), ("B", 20.0, 70), ("A", 0.0, 75), ("stranger", 7.0, 80), ("free", 7.0, 200), ("A", 130.0, day)]
    prices = valid_ticks(tick_records(spark, ticks))
    got = [tuple(r) for r in market_index(prices.unionByName(prices), book).orderBy("minute").collect()]
    means = [(1.1 + 1 + 1) / 3, (1.1 + 2 + 1) / 3, (1.3 + 2 + 1) / 3]
    assert got == [(naive(60 * m), pytest.approx(100 * mean), 1) for m, mean in zip((0, 1, 1440), means, strict=True)]


def test_events_of_a_live_detector(spark):
    # Made-up feed: symbol, price, event second, arrival second. T ticks at second 60, which closes all first windows for late ticks.
    rows = [
        ("same", 100.0, 0, 0), ("same", 110.0, 20, 20),
        ("missed", 100.0, 0, 0), ("missed", 100.0, 20, 20), ("missed", 110.0, 25, 90),
        ("false", 100.0, 0, 0), ("false", 110.0, 20, 20), ("false", 100.0, 25, 90),
        ("changed", 100.0, 0, 0), ("changed", 110.0, 20, 20), ("changed", 120.0, 25, 90),
        ("late but open", 100.0, 31, 31), ("late but open", 110.0, 35, 61),
        ("T", 1.0, 60, 60),
        ("only late", 1.0, 1, 95), ("only late", 2.0, 2, 96),
    ]
    recs = records_df(spark, [(0, k, arrival, tick_json(s, p, second)) for k, (s, p, second, arrival) in enumerate(rows)])
    got = {r.symbol: tuple(r)[2:] for r in reconcile_events(valid_ticks(recs)).collect()}
    near = pytest.approx
    assert got == {
        "same": ("same", near(0.1), near(0.1)),
        "missed": ("missed", near(0.1), 0.0),
        "false": ("false", 0.0, near(0.1)),
        "changed": ("changed", near(0.2), near(0.1)),
        "late but open": ("same", near(0.1), near(0.1)),
        "only late": ("missed", 1.0, None),
    }
