from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import at, tick_json, tick_records

from tickwright.operators.decode import valid_ticks
from tickwright.operators.sequences import rolling_average, running_count
from tickwright.operators.strategies import counter_strategy
from tickwright.sources.topic import read_records, read_records_stream
from tickwright.streaming import keys, state, windows
from tickwright.streaming.runner import StreamTarget, rocksdb_state, run_to_folder

_SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
        ("key", pa.binary()),
        ("value", pa.binary()),
    ]
)


def write_files(folder, files, start=0):
    """Write each list of (partition, offset, arrival seconds, value) records as one Parquet file, in order."""
    os.makedirs(folder, exist_ok=True)
    now = time.time() - 1000
    for i, rows in enumerate(files, start=start):
        cols = list(zip(*rows)) if rows else [[]] * 4
        table = pa.table(
            {
                "topic": ["tick_stream"] * len(rows),
                "partition": list(cols[0]),
                "offset": list(cols[1]),
                "timestamp": [at(a) for a in cols[2]],
                "timestampType": [0] * len(rows),
                "key": [None] * len(rows),
                "value": list(cols[3]),
            },
            schema=_SCHEMA,
        )
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (now + i, now + i))


def tick_files(ticks_per_file, first_offset=0):
    """Files of (symbol, price, event seconds) ticks on partition 0, offsets rising across files."""
    files, off = [], first_offset
    for ticks in ticks_per_file:
        rows = []
        for sym, price, secs in ticks:
            rows.append((0, off, secs, tick_json(sym, price, secs)))
            off += 1
        files.append(rows)
    return files


F1 = [("A", 10.0, 1), ("B", 100.0, 2), ("A", 11.0, 3), ("A", 12.0, 4), ("B", 101.0, 5), ("A", 14.0, 6), ("C", 0.12, 7), ("C", 0.13, 8)]


def test_moving_average_stream_carries_state_across_batches_and_restart(spark, tmp_path):
    feed = str(tmp_path / "feed")
    files = tick_files([F1[:3], F1[3:5], F1[5:]])
    write_files(feed, files[:2])
    target = StreamTarget(str(tmp_path / "out"), str(tmp_path / "ckpt"))

    def run():
        ticks = state.stream_ticks(read_records_stream(spark, feed, max_files_per_trigger=1))
        with rocksdb_state(spark):
            run_to_folder(state.moving_average_stream(ticks, 3), target)

    run()
    write_files(feed, files[2:], start=2)
    run()
    got = {r.offset: r.sma for r in spark.read.parquet(target.output).collect()}
    batch = {r.offset: r.sma for r in rolling_average(valid_ticks(tick_records(spark, F1)), 3).collect()}
    assert got == batch
    assert [got[i] for i in range(8)] == [10.0, 100.0, 10.5, 11.0, 100.5, 12.33, 0.12, 0.13]


def test_moving_average_state_gets_a_row_per_symbol(spark):
    ticks = valid_ticks(tick_records(spark, F1)).coalesce(1)
    assert sorted(r.symbol for r in state.pack_ticks(ticks).collect()) == ["A", "B", "C"]


def test_keyed_strategy_stream_counts_across_batches(spark, tmp_path):
    feed = str(tmp_path / "feed")
    write_files(feed, tick_files([F1[:3], F1[3:5], F1[5:]]))
    target = StreamTarget(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    ticks = state.stream_ticks(read_records_stream(spark, feed, max_files_per_trigger=1), dedupe=False)
    out = state.keyed_strategy_stream(ticks, counter_strategy, "offset long, symbol string, n long")
    run_to_folder(out, target)
    got = {r.offset: r.n for r in spark.read.parquet(target.output).collect()}
    assert [got[i] for i in range(8)] == [1, 1, 2, 3, 2, 4, 1, 2]
    batch = {r.offset: r.n for r in running_count(valid_ticks(tick_records(spark, F1))).collect()}
    assert got == batch


def _keyed(ts, off, arrival):
    return (0, off, arrival, (f'{{"symbol": "A", "price": 1, "timestamp": "{ts}"}}' if ts is not None else '{"symbol": "A"}').encode())


def test_seen_keys_and_totals_survive_restart(spark, tmp_path):
    feed = str(tmp_path / "feed")
    write_files(feed, [[_keyed("t1", 0, 0), _keyed("t2", 1, 1), _keyed("t1", 2, 2)], [_keyed("t3", 3, 3), _keyed(None, 4, 4)]])
    sightings, totals = (StreamTarget(str(tmp_path / f"{n}-out"), str(tmp_path / f"{n}-ckpt")) for n in ("first", "totals"))

    def run():
        with rocksdb_state(spark):
            run_to_folder(keys.first_sightings(read_records_stream(spark, feed, max_files_per_trigger=1), parts=3), sightings)
            run_to_folder(keys.running_totals(read_records_stream(spark, feed, max_files_per_trigger=1), parts=3), totals)
        return keys.monitor_totals(spark.read.parquet(totals.output)).first()

    m = run()
    assert (m.messages, m.unique_messages, m.duplicates, m.first_timestamp, m.latest_timestamp, m.rate) == (5, 4, 1, "t1", None, 1.25)
    # Offset 7 arrives late but first of all; the copy of offset 6 is in a later batch than its original.
    write_files(feed, [[_keyed("t2", 5, 5), _keyed("t4", 6, 6), _keyed("t1", 7, -1)], [_keyed("t4", 6, 6), _keyed("", 8, 9)]], start=2)
    m = run()
    assert (m.messages, m.unique_messages, m.duplicates, m.first_timestamp, m.latest_timestamp, m.rate) == (9, 6, 3, "t1", "", 0.9)
    got = {r.ts_text: r.offset for r in spark.read.parquet(sightings.output).collect()}
    assert got == {"t1": 0, "t2": 1, "t3": 3, None: 4, "t4": 6, "": 8}
    assert spark.read.parquet(sightings.output).count() == 6


def test_seen_keys_are_looked_up_without_python(spark, tmp_path):
    feed, target = str(tmp_path / "feed"), StreamTarget(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    write_files(feed, tick_files([F1]))
    with rocksdb_state(spark):
        query = run_to_folder(keys.first_sightings(read_records_stream(spark, feed)), target)
    assert {op["operatorName"] for p in query.recentProgress for op in p["stateOperators"]} == {"dedupe"}


def test_archive_is_exactly_once_across_restart(spark, tmp_path):
    feed = str(tmp_path / "feed")
    v = tick_json("A", 1.0, 1)
    write_files(feed, [[(0, 0, 0, v), (0, 1, 1, b"junk"), (0, 1, 1, b"junk")], [(1, 0, 2, None), (0, 0, 0, v)]])
    target = StreamTarget(str(tmp_path / "out"), str(tmp_path / "ckpt"))

    def run():
        recs = read_records_stream(spark, feed, max_files_per_trigger=1).dropDuplicates(["partition", "offset"])
        run_to_folder(recs, target)

    run()
    run()
    write_files(feed, [[(1, 1, 3, b"\x00\x01\x02"), (0, 1, 1, b"junk")]], start=2)
    run()
    got = sorted((r.partition, r.offset, r.value) for r in read_records(spark, target.output).collect())
    assert got == [(0, 0, bytearray(v)), (0, 1, bytearray(b"junk")), (1, 0, None), (1, 1, bytearray(b"\x00\x01\x02"))]


def test_first_n_of_a_stream(spark, tmp_path):
    from tickwright.operators.topk import take_first

    feed = str(tmp_path / "feed")
    write_files(feed, tick_files([F1[:3], F1[3:]]))
    target = StreamTarget(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    run_to_folder(take_first(read_records_stream(spark, feed, max_files_per_trigger=1), 5, ["timestamp"]), target)
    assert read_records(spark, target.output).count() == 5
