"""Late data: ticks that arrive behind an event-time watermark, and how far behind.

The watermark a tick sees is the largest event time of any tick that arrived
before it, minus a fixed delay. That is a running maximum over the whole feed in
arrival order. It is computed as a parallel prefix scan: arrival time is cut
into buckets, a window finds the running maximum inside each bucket, and a
table with one row per bucket carries the maximum of all earlier buckets in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.timeutil import duration_micros, seconds_between, utc_hour
from tickwright.operators.sequences import DEFAULT_BUCKET_ROWS, with_bucket
from tickwright.operators.windows import price_change
from tickwright.schemas import ARRIVAL_ORDER, TICK_ORDER


def with_watermark_lag(
    ticks: DataFrame,
    delay: str = "10 seconds",
    *,
    bucket: str = "1 minute",
    bucket_rows: int | None = DEFAULT_BUCKET_ROWS,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Add ``late`` and ``lag_seconds`` to each tick.

    ``lag_seconds`` is the largest earlier-arrived event time minus this tick's, and
    ``late`` is true when it exceeds ``delay``. The first tick has neither. Arrival
    buckets holding more than ``bucket_rows`` ticks are cut into finer slices.
    """
    arrival = order[0]
    t = with_bucket(ticks.withColumn("_all", F.lit(0)), arrival, bucket, "_all", bucket_rows).drop("_all")
    inside = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = t.groupBy("_b").agg(F.max("ts").alias("_bm"))
    t = t.withColumn("_local", F.max("ts").over(inside))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_b", F.max("_bm").over(earlier).alias("_carry"))
    t = t.join(carry, "_b", "left")
    prev = F.greatest(F.col("_local"), F.col("_carry"))
    lag = seconds_between(prev, F.col("ts"))
    late = F.unix_micros(F.col("ts")) < F.unix_micros(prev) - F.lit(duration_micros(delay))
    return t.withColumns({"lag_seconds": lag, "late": F.coalesce(late, F.lit(False))}).drop("_b", "_local", "_carry")


def late_ticks(
    ticks: DataFrame, delay: str = "10 seconds", *, bucket: str = "1 minute", bucket_rows: int | None = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Only the ticks behind the watermark, with their lag."""
    return with_watermark_lag(ticks, delay, bucket=bucket, bucket_rows=bucket_rows).filter(F.col("late")).drop("late")


def lateness_by_hour(ticks: DataFrame, delay: str = "10 seconds", *, bucket: str = "1 minute") -> DataFrame:
    """Per UTC hour of arrival: ticks, late ticks and the worst lag among the late ones."""
    t = with_watermark_lag(ticks, delay, bucket=bucket)
    return t.groupBy(utc_hour(F.col("arrival")).alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long").alias("late"),
        F.max(F.when(F.col("late"), F.col("lag_seconds"))).alias("max_lag_seconds"),
    )


def with_drops(ticks: DataFrame, delay: str = "10 seconds", window: str = "30 seconds", *, bucket: str = "1 minute") -> DataFrame:
    """Add ``dropped``: the watermark had reached the end of the tick's window when the tick arrived; and ``lag_seconds``."""
    t = with_watermark_lag(ticks, delay, bucket=bucket)
    width = duration_micros(window)
    ts = F.unix_micros(F.col("ts"))
    watermark = ts + F.round(F.col("lag_seconds") * 1_000_000).cast("long") - duration_micros(delay)
    closed = ts - F.pmod(ts, F.lit(width)) + width <= watermark
    return t.withColumn("dropped", F.coalesce(closed, F.lit(False))).drop("late")


def reconcile_events(ticks: DataFrame, threshold: float = 0.02, delay: str = "10 seconds", window: str = "30 seconds") -> DataFrame:
    """Momentum events of all ticks against those of a live detector, which never sees ticks later than its watermark.

    One row per symbol and window that is an event in either: ``missed`` live, ``false`` alarm, or in both with the ``same`` or
    ``changed`` prices. Both values come from one pass over the ticks.
    """
    order = F.struct(*TICK_ORDER)
    in_time = F.when(~F.col("dropped"), order)
    prices = with_drops(ticks, delay, window).groupBy("symbol", F.window("ts", window).alias("window")).agg(
        F.min_by("price", order).alias("first"), F.max_by("price", order).alias("last"), F.min_by("price", in_time).alias("live_first"), F.max_by("price", in_time).alias("live_last")
    )
    changes = prices.withColumns({"full_change_pct": price_change(F.col("first"), F.col("last")), "live_change_pct": price_change(F.col("live_first"), F.col("live_last"))})
    full, live = (F.coalesce(F.abs(f"{kind}_change_pct") > threshold, F.lit(False)) for kind in ("full", "live"))
    agree = (F.col("first") == F.col("live_first")) & (F.col("last") == F.col("live_last"))
    status = F.when(~live, "missed").when(~full, "false").when(agree, "same").otherwise("changed")
    return changes.where(full | live).select("symbol", F.col("window.start").alias("start"), status.alias("status"), "full_change_pct", "live_change_pct")


def watermark_drops(
    ticks: DataFrame, delay: str = "10 seconds", window: str = "30 seconds", *, bucket: str = "1 minute"
) -> DataFrame:
    """Per symbol: ticks, ticks a streaming query over ``window`` would drop as late, and the worst lag among them.

    A tick is dropped when the watermark has reached the end of its window; a late tick
    of an open window still counts. This is what a stream fed one record at a time
    drops; larger micro-batches can only drop fewer, since their watermark moves later.
    """
    t = with_drops(ticks, delay, window, bucket=bucket)
    return t.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.sum(F.when(F.col("dropped"), 1).otherwise(0)).cast("long").alias("dropped"),
        F.max(F.when(F.col("dropped"), F.col("lag_seconds"))).alias("max_lag_seconds"),
    )


def late_ticks_by_partition(ticks: DataFrame, delay: str = "10 seconds", *, bucket: str = "1 minute") -> DataFrame:
    """Per topic partition: ticks, late ticks and the worst lag, to spot a producer that falls behind."""
    t = with_watermark_lag(ticks, delay, bucket=bucket)
    return t.groupBy("partition").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long").alias("late"),
        F.max(F.when(F.col("late"), F.col("lag_seconds"))).alias("max_lag_seconds"),
    )
