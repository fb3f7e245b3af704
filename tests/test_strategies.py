from __future__ import annotations

import pytest
from conftest import tick_records

from tickwright.operators.decode import valid_ticks
from tickwright.operators.sequences import rolling_average, running_count
from tickwright.operators.strategies import (
    apply_keyed_strategy,
    apply_strategy,
    counter_strategy,
    run_strategies,
    strategy_counts,
    write_strategies,
)
from tickwright.operators.windows import detect_momentum

F1 = [("A", 10.0, 1), ("B", 100.0, 2), ("A", 11.0, 3), ("A", 12.0, 4), ("B", 101.0, 5), ("A", 14.0, 6), ("C", 0.12, 7), ("C", 0.13, 8)]
SCHEMA = "offset long, symbol string, price double"


def test_record_strategies(spark):
    t = valid_ticks(tick_records(spark, F1))
    kept = apply_strategy(t, lambda r: r if r["price"] > 50 else None, SCHEMA)
    assert sorted(r.offset for r in kept.collect()) == [1, 4]
    assert apply_strategy(t, lambda r: {}, SCHEMA).count() == 0


def test_keyed_strategy_matches_running_count(spark):
    t = valid_ticks(tick_records(spark, F1))
    out = apply_keyed_strategy(t, counter_strategy, "offset long, symbol string, n long")
    got = {r.offset: r.n for r in out.collect()}
    assert [got[i] for i in range(8)] == [1, 1, 2, 3, 2, 4, 1, 2]
    assert got == {r.offset: r.n for r in running_count(t).collect()}


def test_fanout_each_strategy_sees_every_tick(spark):
    t = valid_ticks(tick_records(spark, F1))
    results = run_strategies(
        t,
        {
            "sma": lambda x: rolling_average(x, 3),
            "momentum": lambda x: detect_momentum(x, "30 seconds", 0.02),
            "big": lambda x: apply_strategy(x, lambda r: r if r["price"] > 50 else None, SCHEMA),
        },
    )
    got = {r.strategy: (r.input_rows, r.output_rows) for r in strategy_counts(t, results).collect()}
    assert got == {"sma": (8, 8), "momentum": (8, 2), "big": (8, 2)}


def test_a_failing_strategy_leaves_the_others_written(spark, tmp_path):
    t = valid_ticks(tick_records(spark, F1))
    strategies = {
        "broken": lambda x: apply_strategy(x, lambda r: {"offset": 1 // 0}, "offset long"),
        "sma": lambda x: rolling_average(x, 3),
    }
    with pytest.raises(RuntimeError, match="broken"):
        write_strategies(run_strategies(t, strategies), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "sma")).count() == 8
