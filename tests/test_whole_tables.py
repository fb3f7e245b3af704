"""Jobs without reference SQL, checked over whole stored tables."""

from __future__ import annotations

from conftest import data_root
from pyspark.sql import functions as F

from tickwright.operators.decode import valid_ticks
from tickwright.plans import feed, ticks


def test_encoded_messages_decode_back_to_the_same_ticks(spark):
    root = data_root("odd")
    msgs = feed.encode_tick_messages(spark, root)
    as_records = msgs.select(
        "partition", "offset", F.col("value").cast("binary").alias("value"), F.lit(None).cast("timestamp").alias("timestamp")
    )
    back = valid_ticks(as_records, columns=("partition", "offset", "symbol", "price", "volume", "ts"))
    orig = feed.ticks(spark, root, columns=("partition", "offset", "symbol", "price", "volume", "ts"))
    assert back.count() == orig.count() == msgs.count()
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    assert msgs.filter(F.col("key") != F.get_json_object("value", "$.symbol")).count() == 0


def test_record_strategy_keeps_exactly_the_large_trades(spark):
    root = data_root("odd")
    got = ticks.record_strategy(spark, root)
    t = feed.ticks(spark, root, columns=("partition", "offset", "symbol", "ts", "price", "volume"))
    want = t.filter(F.col("volume") >= 900).select("partition", "offset")
    assert got.count() == want.count()
    assert got.select("partition", "offset").exceptAll(want).count() == 0
    joined = got.join(t, ["partition", "offset"]).filter(F.abs(F.col("notional") - F.col("price") * F.col("volume")) > 0.005)
    assert joined.count() == 0
