"""Streams that read whole tables, keep ticks of open windows, and resume after a failed batch; loads that can run again."""

from __future__ import annotations

from conftest import at, records_df, tick_json, tick_records
from tickwright.operators.lateness import watermark_drops
from tickwright.plans.feed import write_tick_history
from tickwright.sources.topic import read_records_stream
from tickwright.streaming.runner import StreamTarget, run_to_folder
from tickwright.streaming.windows import window_average_stream


def test_stream_reads_a_folder_table_by_uri(spark, tmp_path):
    path = tmp_path / "feed.parquet"
    tick_records(spark, [("A", 10.0, k) for k in range(20)]).repartition(3).write.parquet(str(path))
    target = StreamTarget.fresh(spark, "folder-by-uri")
    run_to_folder(read_records_stream(spark, f"file://{path}"), target, name="folder_by_uri", fmt="parquet")
    assert spark.read.parquet(target.output).count() == 20


def test_late_tick_of_an_open_window_counts(spark, tmp_path):
    # The third tick is 11 s behind the second, whose watermark is still inside the first tick's window of 30 s.
    for k, (price, second) in enumerate([(10.0, 2.0), (20.0, 28.0), (60.0, 12.0), (1.0, 100.0)]):
        records_df(spark, [(0, k, 100.0 + k, tick_json("A", price, second))]).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    target = StreamTarget.fresh(spark, "open-window")
    stream = window_average_stream(read_records_stream(spark, str(tmp_path / "feed"), max_files_per_trigger=1), "30 seconds")
    run_to_folder(stream, target, name="open_window", fmt="parquet")
    first = spark.read.parquet(target.output).orderBy("start").first()
    assert first["sma"] == 30.0


def test_history_load_without_bad_records_can_run_again(spark, tmp_path):
    feed = tick_records(spark, [("A", 10.0, 1), ("B", 20.0, 2)])
    for _ in range(2):
        write_tick_history(feed, str(tmp_path / "ticks"), str(tmp_path / "bad"))
    assert spark.read.parquet(str(tmp_path / "ticks")).count() == 2


def test_message_sent_again_in_a_later_load_is_stored_once(spark, tmp_path):
    first, second = tick_json("A", 10.0, 1), tick_json("A", 20.0, 2)
    for load in ([(0, 0, 1.0, first)], [(1, 7, 90.0, first), (1, 8, 91.0, second)]):
        write_tick_history(records_df(spark, load), str(tmp_path / "ticks"), str(tmp_path / "bad"))
    stored = spark.read.parquet(str(tmp_path / "ticks")).orderBy("ts").collect()
    assert [(r["partition"], r["offset"], r["price"]) for r in stored] == [(0, 0, 10.0), (1, 8, 20.0)]


def test_only_ticks_of_closed_windows_are_dropped(spark):
    rows = [(0, k, at(100 + k), "A", at(s)) for k, s in enumerate([5.0, 39.0, 20.0, 45.0, 21.0])]
    ticks = spark.createDataFrame(rows, "partition int, offset long, arrival timestamp, symbol string, ts timestamp")
    # Watermarks are 29 s before the third tick and 35 s before the last, whose window ends at 30 s.
    assert watermark_drops(ticks).first()["dropped"] == 1
