"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from conftest import data_root

from tickwright.plans import feed, runs, ticks


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


def test_feed_scan_reads_only_needed_columns(spark, root):
    p = plan(ticks.momentum_events(spark, root))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", p)
    assert scans
    for s in scans:
        names = {c.split("#")[0] for c in s.replace(" ", "").split(",")}
        assert names == {"partition", "offset", "value"}


def test_window_jobs_stay_in_the_jvm(spark, root):
    for job in (ticks.momentum_events, ticks.window_average, ticks.rolling_average, ticks.minute_bars):
        p = plan(job(spark, root))
        assert "ArrowEvalPython" not in p and "MapInPandas" not in p and "BatchEvalPython" not in p


def test_copy_insensitive_jobs_skip_copy_removal(spark, root):
    p = plan(ticks.momentum_events(spark, root))
    hash_exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", p)
    assert len(hash_exchanges) == 1 and "symbol" in hash_exchanges[0]


def test_copy_removal_is_hash_based(spark, root):
    for df in (ticks.window_open_close(spark, root), feed.message_counts(spark, root), runs.batch_rates(spark, root)):
        assert "SortAggregate(key=[partition" not in plan(df)


def test_small_tables_join_by_broadcast_after_size_check(spark, root):
    p = plan(ticks.unknown_symbols(spark, root))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_filters_reach_the_scan(spark, root):
    p = plan(runs.progress_metrics(spark, root))
    assert re.search(r"PushedFilters: \[IsNotNull\(progress\)", p)


def test_duplicate_flags_join_on_unique_positions(spark, root):
    p = plan(feed.duplicate_flags(spark, root))
    joins = re.findall(r"(?:SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin) \[([^\]]*)\]", p)
    assert joins and all({c.split("#")[0].strip() for c in j.split(",")} == {"partition", "offset"} for j in joins)


def test_first_messages_never_shuffles_payloads_by_hash(spark, root):
    p = plan(feed.first_messages(spark, root))
    assert "TakeOrderedAndProject" in p
    assert not re.search(r"Exchange hashpartitioning\([^)]*value", p)


def test_scans_per_symbol_read_the_feed_once(spark, root):
    for job in (ticks.rolling_average, ticks.late_ticks, ticks.keyed_counter_strategy):
        df = job(spark, root)
        df.collect()
        final = plan(df).split("== Initial Plan ==")[0]
        assert final.count("FileScan") == 1, job.__name__
