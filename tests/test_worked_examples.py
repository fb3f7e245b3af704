"""Jobs on one small feed whose results are worked out by hand."""

from __future__ import annotations

import pytest
from conftest import at, records_df, tick_json

from tickwright.operators.metrics import daily_processor_stats
from tickwright.plans import feed, ticks

# Made-up feed: partition, offset, arrival second, symbol, price, event second, volume. The last tick is 30 s late.
TICKS = [
    (0, 0, 1.0, "A", 100.0, 1, 100),
    (0, 1, 11.0, "A", 110.0, 11, 300),
    (0, 2, 20.0, "B", 50.0, 20, 200),
    (1, 0, 40.0, "B", 49.0, 25, 200),
    (0, 3, 70.0, "A", 99.0, 70, 100),
    (1, 1, 71.0, "B", 60.0, 40, 100),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    rows = [(p, o, arrival, tick_json(symbol, price, second, volume)) for p, o, arrival, symbol, price, second, volume in TICKS]
    records_df(spark, rows).write.parquet(f"{folder}/tick_feed.parquet")
    book = spark.createDataFrame([("A", 90.0, at(-3600))], "symbol string, start_price double, updated_at timestamp")
    book.write.parquet(f"{folder}/price_book.parquet")
    return folder


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (ticks.latest_prices, "symbol price volume ticks", [("A", 99.0, 100, 3), ("B", 60.0, 100, 3)]),
        (ticks.quote_board, "symbol bid ask", [("A", 98.9, 99.1), ("B", 59.94, 60.06)]),
        (ticks.unknown_symbols, "symbol ticks", [("B", 3)]),
        (ticks.top_daily_movers, "rank symbol price_change_pct", [(1, "B", 0.2), (2, "A", -0.01)]),
        # A rises by 10 % in its first window; B falls by exactly 2 %, which is no event.
        (ticks.daily_momentum_counts, "symbol events rises falls", [("A", 1, 1, 0)]),
        (ticks.vwap_bars, "symbol vwap volume ticks", [("A", 99.0, 100, 1), ("A", 107.5, 400, 2), ("B", 51.6, 500, 3)]),
        (ticks.late_ticks_by_partition, "partition ticks late max_lag_seconds", [(0, 4, 0, None), (1, 2, 1, 30.0)]),
        (ticks.lateness_by_hour, "ticks late max_lag_seconds", [(6, 1, 30.0)]),
        (feed.daily_tick_coverage, "symbol ticks distinct_payloads", [("A", 3, 3), ("B", 3, 3)]),
        (feed.feed_audit_by_partition, "partition messages duplicates max_offset rate", [(0, 4, 0, 3, 4 / 69), (1, 2, 0, 1, 2 / 31)]),
        (feed.feed_audit_by_symbol, "symbol messages unique_messages rate", [("A", 3, 3, 3 / 69), ("B", 3, 3, 3 / 51)]),
        (feed.event_topic_audit, "messages unique_messages duplicates", [(1, 1, 0)]),
    ],
)
def test_worked_example(spark, root, job, columns, expected):
    names = columns.split()
    rows = job(spark, root).select(*names).orderBy(*names[:2]).collect()
    got = [tuple(v if v is None or isinstance(v, str) else float(v) for v in r) for r in rows]
    assert len(got) == len(expected)
    for have, want in zip(got, expected, strict=True):
        assert have == pytest.approx(want)


def test_daily_processor_stats(spark):
    # Made-up runs: two on the first day, one on the next, which never processed a message.
    runs = [("loop_sma", at(0), 100, 0.5, 10.0), ("loop_sma", at(3600), 300, 1.0, 30.0), ("loop_sma", at(90_000), 0, 0.0, None)]
    summary = spark.createDataFrame(runs, "processor string, start_time timestamp, total_messages long, capture_rate double, avg_throughput double")
    got = [tuple(r)[2:] for r in daily_processor_stats(summary).orderBy("day").collect()]
    assert got == [(2, 400, 0.75, 20.0), (1, 0, 0.0, None)]
