"""Streaming progress reports as a table: one row per micro-batch.

Progress is read from a log of polled reports (JSON text), such as one collected
by a ``StreamingQueryListener`` or by polling ``lastProgress``. Polling can miss a
batch or read it twice; a report read twice gives one row, and a missed batch
stays missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.ratios import ratio_or_zero
from tickwright.functions.timeutil import parse_zoned_time, seconds_between
from tickwright.schemas import PROGRESS_SCHEMA

REPORT_KEY = ("run_id", "processor", "query_run_id", "batch_id")


def progress_table(progress_log: DataFrame) -> DataFrame:
    """Parse polled progress reports into one metrics row per (run_id, processor, query run, batch).

    Columns: run_id, processor, query_id, query_run_id, batch_id, reported_at,
    messages, seconds (trigger execution time), latency, throughput, dropped_late
    (rows dropped by the watermark over all state operators), max_state_rows,
    max_memory_bytes, max_event_time and watermark.
    """
    p = F.from_json(F.col("progress"), PROGRESS_SCHEMA)
    df = progress_log.filter(F.col("progress").isNotNull()).select("run_id", "processor", p.alias("p"))
    ops = F.col("p.stateOperators")
    df = df.select(
        "run_id",
        "processor",
        F.col("p.id").alias("query_id"),
        F.col("p.runId").alias("query_run_id"),
        F.col("p.batchId").alias("batch_id"),
        parse_zoned_time(F.col("p.timestamp")).alias("reported_at"),
        F.col("p.numInputRows").alias("messages"),
        (F.col("p.durationMs")["triggerExecution"] / 1000.0).alias("seconds"),
        F.coalesce(
            F.aggregate(ops, F.lit(0).cast("long"), lambda a, o: a + F.coalesce(o["numRowsDroppedByWatermark"], F.lit(0))),
            F.lit(0),
        ).cast("long").alias("dropped_late"),
        F.array_max(F.transform(ops, lambda o: o["numRowsTotal"])).alias("max_state_rows"),
        F.array_max(F.transform(ops, lambda o: o["memoryUsedBytes"])).alias("max_memory_bytes"),
        parse_zoned_time(F.col("p.eventTime.max")).alias("max_event_time"),
        parse_zoned_time(F.col("p.eventTime.watermark")).alias("watermark"),
    )
    df = df.dropDuplicates(list(REPORT_KEY))
    return df.withColumns(
        {
            "latency": ratio_or_zero(F.col("seconds"), F.col("messages")),
            "throughput": ratio_or_zero(F.col("messages"), F.col("seconds")),
        }
    )


def late_drops(progress: DataFrame) -> DataFrame:
    """Per run and processor: batches, batches with late drops, rows dropped, and messages."""
    return progress.groupBy("run_id", "processor").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum(F.when(F.col("dropped_late") > 0, 1).otherwise(0)).cast("long").alias("batches_with_drops"),
        F.sum("dropped_late").cast("long").alias("dropped_late"),
        F.sum("messages").cast("long").alias("messages"),
    )


def state_usage(progress: DataFrame) -> DataFrame:
    """Per query run: batches and the most state rows and memory any batch reported."""
    return progress.groupBy("run_id", "processor", "query_run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.max("max_state_rows").alias("max_state_rows"),
        F.max("max_memory_bytes").alias("max_memory_bytes"),
    )


def watermark_lag(progress: DataFrame) -> DataFrame:
    """Per micro-batch with event times: newest event time, watermark and how far the watermark trails."""
    return progress.filter(F.col("max_event_time").isNotNull()).select(
        "run_id",
        "processor",
        "query_run_id",
        "batch_id",
        "max_event_time",
        "watermark",
        seconds_between(F.col("max_event_time"), F.col("watermark")).alias("lag_seconds"),
    )
