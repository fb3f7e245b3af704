"""Stored tables that are added to day by day: events by date, versions of the price book, daily summaries."""

from __future__ import annotations

import os

from conftest import at, records_df, tick_json, tick_records

from tickwright.operators.decode import valid_ticks
from tickwright.plans import history
from tickwright.plans.feed import open_quarantine, repair_history, write_tick_history
from tickwright.sources.sinks import read_latest, read_versions

DAY = 86_400


def files_of(path):
    """Every data file under ``path`` with the time of its last change."""
    return {os.path.join(f, n): os.stat(os.path.join(f, n)).st_mtime_ns for f, _, names in os.walk(path) for n in names if n.endswith(".parquet")}


def test_redoing_a_date_leaves_the_others_alone(spark, tmp_path):
    ticks, bad, events = (str(tmp_path / n) for n in ("ticks", "quarantine", "events"))
    feed = [("A", 100.0, 0), ("A", 110.0, 20), ("A", 100.0, DAY), ("A", 120.0, DAY + 5), ("A", 100.0, 2 * DAY), ("B", 5.0, 2 * DAY)]
    write_tick_history(tick_records(spark, feed), ticks, bad)

    def found():
        return sorted((r.symbol, r.start_price, r.end_price) for r in history.read_events(spark, events).collect())

    history.write_events_by_date(spark.read.parquet(ticks), events)
    assert found() == [("A", 100.0, 110.0), ("A", 100.0, 120.0)]
    before = files_of(events)
    second = at(DAY).date()
    history.write_events_by_date(spark.read.parquet(ticks), events, [second])
    after = files_of(events)
    assert found() == [("A", 100.0, 110.0), ("A", 100.0, 120.0)]
    other = {f for f in before if f"day={second}" not in f}
    assert len(other) == 2 and all(after[f] == before[f] for f in other)
    assert not {f for f in before if f"day={second}" in f} & set(after)

    # A late tick takes the second date's event away.
    write_tick_history(records_df(spark, [(1, 0, 3 * DAY, tick_json("A", 100.0, DAY + 29))]), ticks, bad)
    history.write_events_by_date(spark.read.parquet(ticks), events, [second])
    assert found() == [("A", 100.0, 110.0)]


def test_price_book_versions(spark, tmp_path):
    path = str(tmp_path / "book")
    book = spark.createDataFrame([("A", 10.0, at(-DAY)), ("Z", 5.0, at(-DAY))], "symbol string, start_price double, updated_at timestamp")
    feed = [("A", 11.0, 1), ("A", 0.0, 2), ("b", 2.0, DAY), ("A", 12.0, 2 * DAY)]

    def refresh(count):
        history.add_book_versions(book, valid_ticks(tick_records(spark, feed[:count])), path)
        rows = read_versions(spark, path).collect()
        return {v: {r.symbol: r.start_price for r in rows if r.version == v} for v in {r.version for r in rows}}

    expected = {0: {"A": 10.0, "Z": 5.0}, 1: {"A": 11.0, "Z": 5.0}, 2: {"A": 11.0, "Z": 5.0, "b": 2.0}}
    assert refresh(3) == expected
    before = files_of(path)
    assert refresh(3) == expected and files_of(path) == before
    (tmp_path / "book" / "v4" / "_temporary").mkdir(parents=True)  # as a failed refresh leaves it
    assert {r.symbol: r.start_price for r in read_latest(spark, path).collect()} == expected[2]
    assert refresh(4) == expected | {3: {"A": 12.0, "Z": 5.0, "b": 2.0}}
    assert all(files_of(path)[f] == before[f] for f in before)


def test_weekly_profile_from_daily_summaries(spark, tmp_path):
    path = str(tmp_path / "weekly")
    days = [0, 1, 6, 7, 20]

    def arrived(chosen):
        # Made-up ticks: 500 a day, each at a time of its own, with delays of 0.00 to 4.99 s.
        rows = [("S", d, k, at(d * DAY + 50_000 + k), at(d * DAY + 50_000 + k * 0.99)) for d in chosen for k in range(500)]
        return spark.createDataFrame(rows, "symbol string, partition int, offset long, arrival timestamp, ts timestamp")

    first = sorted(tuple(r) for r in history.renew_profiles(arrived(days[:4]), path).collect())
    before = files_of(path)
    renewed = history.renew_profiles(arrived(days), path)
    assert all(files_of(path)[f] == before[f] for f in before) and len(files_of(path)) > len(before)
    got = {(r.day - at(0).date()).days: r for r in renewed.collect()}
    assert {d: got[d].ticks for d in days} == {0: 500, 1: 1000, 6: 1500, 7: 1500, 20: 500} and set(got) == set(days)
    assert sorted(tuple(r) for d, r in got.items() if d != 20) == first
    for r in got.values():
        assert abs(r.approx_unique - r.ticks) <= 0.05 * r.ticks
        assert abs(r.p50_delay - 2.5) <= 0.05 and abs(r.p95_delay - 4.75) <= 0.05 and abs(r.p99_delay - 4.95) <= 0.05


def test_repaired_ticks_replace_faulty_ones(spark, tmp_path):
    ticks, bad, repairs = (str(tmp_path / n) for n in ("ticks", "quarantine", "repairs"))
    book = spark.createDataFrame([("ABC",), ("ABC",), ("Two",), ("TWO",), (None,)], "symbol string")
    # Deliberately faulty messages, made up for this test.
    payloads = [
        tick_json("ABC", 1.0, 0),
        tick_json(" abc ", " 2.50 ", 1, volume="7"),
        tick_json("two", 3.0, 2),  # either of two symbols
        tick_json("ABC", "1e3", 3),
        tick_json("ABC", 4.0, 4, volume="99999999999"),
        tick_json("ABC", 5.0, DAY, volume="5"),
        tick_json("ABC", 6.0, 2 * DAY),
        tick_json("aBC", 7.0, 5),
        tick_json("aBC", 7.0, 5),  # sent twice
        b"junk",
        None,
    ]
    recs = records_df(spark, [(0, k, k, p) for k, p in enumerate(payloads)])
    write_tick_history(recs, ticks, bad)
    before = files_of(ticks)

    def stored():
        return sorted((r.offset, r.symbol, r.price, r.volume) for r in spark.read.parquet(ticks).collect())

    expected = [
        (0, "ABC", 1.0, 100), (1, "ABC", 2.5, 7), (2, "two", 3.0, 100), (4, "ABC", 4.0, None),
        (5, "ABC", 5.0, 5), (6, "ABC", 6.0, 100), (7, "ABC", 7.0, 100),
    ]
    repair_history(recs, book, ticks, repairs)
    assert stored() == expected
    untouched = {f for f in before if f"day={at(2 * DAY).date()}" in f}
    after = files_of(ticks)
    assert untouched and all(after.get(f) == before[f] for f in untouched)
    log = spark.read.parquet(repairs)
    assert {r.offset: r.repaired for r in log.collect()} == {1: ["symbol", "price", "volume"], 5: ["volume"], 7: ["symbol"], 8: ["symbol"]}
    assert {r.offset: r.reason for r in open_quarantine(spark.read.parquet(bad), log).collect()} == {3: "bad_price", 9: "not_object", 10: "null_value"}

    # Neither another repair nor another load changes anything.
    write_tick_history(recs, ticks, bad)
    repair_history(recs, book, ticks, repairs)
    assert stored() == expected and spark.read.parquet(repairs).count() == 4
    assert all(files_of(ticks).get(f) == after[f] for f in after)
