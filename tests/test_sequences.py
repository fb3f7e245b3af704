from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from conftest import at, tick_records
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwright.operators.decode import valid_ticks
from tickwright.operators.sequences import (
    compound_prices,
    compound_prices_stepwise,
    rolling_average,
    running_count,
    with_bucket,
)

# Hand-computed moving average of size 3, ts = seq.
F1 = [
    ("A", 10.00, 1),
    ("B", 100.00, 2),
    ("A", 11.00, 3),
    ("A", 12.00, 4),
    ("B", 101.00, 5),
    ("A", 14.00, 6),
    ("C", 0.12, 7),
    ("C", 0.13, 8),
]
F1_SMA = [10.00, 100.00, 10.50, 11.00, 100.50, 12.33, 0.12, 0.13]


def _by_offset(df, col):
    return [r[col] for r in sorted(df.collect(), key=lambda r: r.offset)]


@pytest.mark.parametrize("bucket", ["1 hour", "1 second", "2 seconds"])
def test_rolling_average_hand_case(spark, bucket):
    t = valid_ticks(tick_records(spark, F1))
    assert _by_offset(rolling_average(t, 3, bucket=bucket), "sma") == F1_SMA


def test_rolling_average_size_one_is_price(spark):
    t = valid_ticks(tick_records(spark, F1))
    assert _by_offset(rolling_average(t, 1, bucket="1 second"), "sma") == [p for _, p, _ in F1]


def _brute_sma(rows, size):
    """Moving average by plain iteration over each symbol's ticks in (ts, offset) order."""
    out = {}
    by_symbol = {}
    for off, (sym, price, ts) in enumerate(rows):
        by_symbol.setdefault(sym, []).append((ts, off, round(price * 100)))
    for ticks in by_symbol.values():
        ticks.sort()
        for i, (_, off, _c) in enumerate(ticks):
            window = [c for _, _, c in ticks[max(0, i - size + 1) : i + 1]]
            s, n = sum(window), len(window)
            out[off] = float((Decimal(s) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) / 100
    return out


tick_lists = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),
        st.integers(min_value=0, max_value=50_000).map(lambda c: c / 100),
        st.integers(min_value=0, max_value=40).map(float),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=tick_lists,
    size=st.integers(min_value=1, max_value=7),
    bucket=st.sampled_from(["1 second", "3 seconds", "1 minute"]),
    bucket_rows=st.sampled_from([None, 1, 3, 1000]),
)
def test_rolling_average_matches_brute_force(spark, rows, size, bucket, bucket_rows):
    t = valid_ticks(tick_records(spark, rows))
    got = {r.offset: r.sma for r in rolling_average(t, size, bucket=bucket, bucket_rows=bucket_rows).collect()}
    assert got == _brute_sma(rows, size)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tick_lists, bucket=st.sampled_from(["1 second", "5 seconds", "1 minute"]), bucket_rows=st.sampled_from([None, 2]))
def test_running_count_matches_brute_force(spark, rows, bucket, bucket_rows):
    t = valid_ticks(tick_records(spark, rows))
    got = {r.offset: r.n for r in running_count(t, bucket=bucket, bucket_rows=bucket_rows).collect()}
    want = {}
    for sym in {r[0] for r in rows}:
        ticks = sorted((ts, off) for off, (s, _, ts) in enumerate(rows) if s == sym)
        want.update({off: i + 1 for i, (_, off) in enumerate(ticks)})
    assert got == want


def _returns(spark, rets, symbol="X", start=100.0):
    rows = [(symbol, at(i).replace(tzinfo=None), i, r) for i, r in enumerate(rets)]
    returns = spark.createDataFrame(rows, "symbol string, ts timestamp, seq long, ret double")
    book = spark.createDataFrame([(symbol, start)], "symbol string, start_price double")
    return returns, book


def test_compounding_hand_cases(spark):
    r, b = _returns(spark, [0.01, -0.02, 0.005])
    assert [round(p, 2) for p in _seq(compound_prices(r, b))] == [101.00, 98.98, 99.47]
    assert _seq(compound_prices_stepwise(r, b)) == [101.00, 98.98, 99.47]
    r, b = _returns(spark, [0.00004] * 3)
    assert [round(p, 2) for p in _seq(compound_prices(r, b))] == [100.00, 100.01, 100.01]
    assert _seq(compound_prices_stepwise(r, b)) == [100.00, 100.00, 100.00]


def _seq(df):
    return [r.price for r in sorted(df.collect(), key=lambda r: r.seq)]


def test_compounding_skips_nulls_copies_and_unknown_symbols(spark):
    rows = [
        ("X", at(0).replace(tzinfo=None), 0, 0.1),
        ("X", at(1).replace(tzinfo=None), 1, None),
        ("X", at(2).replace(tzinfo=None), 2, 0.1),
        ("X", at(2).replace(tzinfo=None), 2, 0.1),
        ("Y", at(0).replace(tzinfo=None), 3, 0.5),
    ]
    returns = spark.createDataFrame(rows, "symbol string, ts timestamp, seq long, ret double")
    book = spark.createDataFrame([("X", 10.0)], "symbol string, start_price double")
    assert _seq(compound_prices(returns, book)) == pytest.approx([11.0, 12.1])
    assert _seq(compound_prices_stepwise(returns, book)) == [11.0, 12.1]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rets=st.lists(st.floats(min_value=-0.05, max_value=0.05, allow_nan=False), min_size=1, max_size=40))
def test_compounding_matches_brute_force(spark, rets):
    r, b = _returns(spark, rets)
    price, stepped = 100.0, Decimal("100.00")
    want, want_steps = [], []
    for x in rets:
        price *= 1 + x
        want.append(price)
        stepped = (stepped * (1 + Decimal(repr(x)))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want_steps.append(float(stepped))
    assert _seq(compound_prices(r, b, bucket="3 seconds")) == pytest.approx(want, rel=1e-12)
    assert _seq(compound_prices(r, b, bucket="1 minute", bucket_rows=4)) == pytest.approx(want, rel=1e-12)
    assert _seq(compound_prices_stepwise(r, b)) == want_steps


def test_stepwise_compounding_matches_a_sequential_loop_on_stored_returns(spark):
    import os

    import duckdb

    from conftest import data_root
    from tickwright.plans import ticks as jobs

    root = data_root("odd")
    got = {r.seq: r.price for r in jobs.compound_prices_stepwise(spark, root).collect()}
    rows = duckdb.sql(
        f"""SELECT DISTINCT r.symbol, r.ts, r.seq, r.ret, b.start_price
        FROM '{os.path.join(root, "tick_returns.parquet")}' r JOIN '{os.path.join(root, "price_book.parquet")}' b USING (symbol)
        WHERE r.ret IS NOT NULL ORDER BY r.symbol, r.ts, r.seq"""
    ).fetchall()
    want, current, price = {}, None, None
    for symbol, _ts, seq, ret, start in rows:
        if symbol != current:
            current, price = symbol, Decimal(repr(start)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        price = (price * (1 + Decimal(repr(ret)))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want[seq] = float(price)
    assert got == want


def test_rows_are_not_shuffled_to_find_crowded_buckets(spark):
    rows = spark.range(100).select(F.lit("A").alias("symbol"), F.timestamp_seconds("id").alias("ts"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the rows were too many to estimate the buckets as few
    try:
        plan = with_bucket(rows, "ts", "1 hour", bucket_rows=10)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
