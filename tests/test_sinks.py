from __future__ import annotations

import json

from conftest import records_df, tick_json

from tickwright.operators.decode import valid_ticks
from tickwright.operators.encode import encode_messages
from tickwright.plans.feed import write_tick_history
from tickwright.sources.sinks import append_new, read_latest, write_messages, write_version


def test_tick_history_load_is_idempotent(spark, tmp_path):
    v = tick_json("A", 1.0, 1)
    # Made-up feed: a tick sent twice at different offsets, a full copy, and junk bytes.
    rows = [(0, 0, 0.0, v), (1, 4, 2.0, v), (0, 1, 1.0, tick_json("B", 2.0, 90_000)), (0, 1, 1.0, tick_json("B", 2.0, 90_000)), (0, 2, 1.5, b"junk")]
    recs = records_df(spark, rows)
    ticks, bad = str(tmp_path / "ticks"), str(tmp_path / "quarantine")
    write_tick_history(recs, ticks, bad)
    write_tick_history(recs, ticks, bad)
    got = sorted((r.symbol, r.partition, r.offset, str(r.day)) for r in spark.read.parquet(ticks).collect())
    assert got == [("A", 0, 0, "2025-02-27"), ("B", 0, 1, "2025-02-28")]
    assert [(r.offset, r.reason) for r in spark.read.parquet(bad).collect()] == [(2, "not_object")]


def test_append_new_adds_only_missing_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(0, 1, "a"), (0, 2, "b")], "partition int, offset long, v string")
    append_new(df, path, ("partition", "offset"))
    more = spark.createDataFrame([(0, 2, "b"), (0, 3, "c")], "partition int, offset long, v string")
    append_new(more, path, ("partition", "offset"))
    assert sorted(r.offset for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_messages_to_text_folder_keyed_by_symbol(spark, tmp_path):
    recs = records_df(spark, [(0, 0, 0.0, tick_json("A", 1.5, 1)), (0, 1, 0.0, tick_json("B", 2.5, 2))])
    out = str(tmp_path / "msgs")
    write_messages(encode_messages(valid_ticks(recs)), path=out)
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert sorted((m["key"], json.loads(m["value"])["symbol"]) for m in lines) == [("A", "A"), ("B", "B")]


def test_price_book_refresh_is_idempotent(spark):
    from conftest import at

    from tickwright.operators.prices import refresh_price_book

    book = spark.createDataFrame(
        [("A", 10.0, at(-3600).replace(tzinfo=None)), ("Z", 5.0, at(-3600).replace(tzinfo=None))],
        "symbol string, start_price double, updated_at timestamp",
    )
    recs = records_df(
        spark,
        [(0, 0, 0.0, tick_json("A", 11.0, 1)), (0, 1, 0.0, tick_json("A", 0.0, 2)), (0, 2, 0.0, tick_json("a ", 3.0, 3))],
    )
    once = refresh_price_book(book, valid_ticks(recs))
    twice = refresh_price_book(once, valid_ticks(recs))
    rows = sorted((r.symbol, r.start_price) for r in once.collect())
    assert rows == [("A", 11.0), ("Z", 5.0), ("a ", 3.0)]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_price_book_is_refreshed_as_a_new_version(spark, tmp_path):
    from conftest import at

    from tickwright.operators.prices import refresh_price_book

    path = str(tmp_path / "book")
    book = spark.createDataFrame([("A", 10.0, at(0).replace(tzinfo=None))], "symbol string, start_price double, updated_at timestamp")
    first = write_version(book, path)
    ticks = valid_ticks(records_df(spark, [(0, 0, 0.0, tick_json("A", 11.0, 1))]))
    for _ in range(2):
        write_version(refresh_price_book(read_latest(spark, path), ticks), path)
        assert [(r.symbol, r.start_price) for r in read_latest(spark, path).collect()] == [("A", 11.0)]
    assert spark.read.parquet(first).first().start_price == 10.0
    (tmp_path / "book" / "v4" / "_temporary").mkdir(parents=True)  # as a failed write leaves it
    assert read_latest(spark, path).count() == 1
    assert write_version(book, path).endswith("v5")


def test_message_sink_arguments(spark, tmp_path):
    import pytest

    from tickwright.sources.topic import read_records_stream

    df = spark.createDataFrame([("A", "{}")], "key string, value string")
    with pytest.raises(ValueError):
        write_messages(df)
    with pytest.raises(ValueError):
        write_messages(df, path=str(tmp_path / "a"), topic="t")
    (tmp_path / "none").mkdir()
    stream = read_records_stream(spark, str(tmp_path / "none"))
    with pytest.raises(ValueError):
        write_messages(stream.selectExpr("CAST(value AS STRING) AS value"), path=str(tmp_path / "b"))


def test_records_stream_reads_one_file_through_its_folder(spark, tmp_path):
    from conftest import RECORD_DDL, at

    from tickwright.sources.topic import read_records_stream

    folder = tmp_path / "feed"
    rows = [("tick_stream", 0, i, at(i), 0, None, tick_json("A", 1.0, i)) for i in range(3)]
    spark.createDataFrame(rows, RECORD_DDL).coalesce(1).write.parquet(str(folder / "tick_feed.parquet"))
    spark.createDataFrame(rows, RECORD_DDL).write.parquet(str(folder / "other.parquet"))
    stream = read_records_stream(spark, str(folder / "tick_feed.parquet"), max_files_per_trigger=1, spread=2)
    assert stream.isStreaming
