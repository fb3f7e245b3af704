"""Windowed streams: momentum events and window averages, each window emitted once.

The watermark is the largest event time seen so far, over all symbols, minus
``delay``. A window is appended once the watermark passes its end and never
changes; ticks for a window already emitted are dropped (they show up as
``numRowsDroppedByWatermark`` in the query's progress).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.decode import parse_records
from tickwright.operators.encode import encode_all
from tickwright.operators.windows import detect_momentum, window_average

TICK_COLUMNS = ("partition", "offset", "arrival", "symbol", "ts", "price", "volume")


def watermarked_ticks(records: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """Valid ticks of a record stream with an event-time watermark on ``ts``.

    The event time is parsed before the watermark is set, as the watermark needs a
    timestamp column.
    """
    ticks = parse_records(records).filter(F.col("valid")).select(*TICK_COLUMNS)
    return ticks.withWatermark("ts", delay)


def with_lateness(ticks: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """Set the event-time watermark of a tick stream: ticks more than ``delay`` behind the newest are late."""
    return ticks.withWatermark("ts", delay)


def first_sightings_within(records: DataFrame, keys: list[str], delay: str = "10 minutes") -> DataFrame:
    """Pass on one record per key with the state store, forgetting keys ``delay`` after their arrival.

    This bounds state by time; which record of a micro-batch is kept is not
    defined, and a key seen again after ``delay`` passes again. For the first
    record in arrival order with unbounded memory of keys, see
    :func:`tickwright.streaming.keys.first_sightings`.
    """
    parsed = parse_records(records).withWatermark("arrival", delay)
    return parsed.dropDuplicatesWithinWatermark(keys)


def momentum_stream(
    records: DataFrame, window: str = "30 seconds", threshold: float = 0.02, delay: str = "10 seconds"
) -> DataFrame:
    """Momentum events of a record stream.

    Copies of a record carry the same tick, and open and close ignore copies, so no
    de-duplication state is needed.
    """
    return detect_momentum(watermarked_ticks(records, delay), window, threshold)


def window_average_stream(records: DataFrame, window: str = "10 seconds", delay: str = "10 seconds") -> DataFrame:
    """Mean, last price and last time per symbol and window of a record stream.

    Copies of a record are dropped before averaging. The window is part of the
    de-duplication key, so a tick counts as late only once its window has closed, and
    the same watermark evicts the state.
    """
    ticks = watermarked_ticks(records, delay).withColumn("window", F.window("ts", window))
    # A stream has one event-time column; from here on that is the window, and ``ts`` is a plain time.
    ticks = ticks.withColumn("ts", F.timestamp_micros(F.unix_micros("ts")))
    return window_average(ticks.dropDuplicates(["partition", "offset", "window"]), F.col("window"))


def as_messages(results: DataFrame) -> DataFrame:
    """Result rows as JSON messages, keyed by symbol, for a topic or text sink."""
    return encode_all(results, key="symbol" if "symbol" in results.columns else None)
