"""Jobs over backtest run, batch and progress logs: rates, rollups, summaries and streaming health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import metrics, progress
from tickwright.sources import tables


def batch_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-poll latency and throughput of in-process processors."""
    b = metrics.unique_batches(tables.batch_metrics(spark, root))
    return metrics.batch_rates(b).select(
        "run_id", "processor", "batch_id", "messages", "seconds", "latency", "throughput"
    )


def batches_until_empty(spark: SparkSession, root: str) -> DataFrame:
    """The polls a performance test uses: at most 10 per run and processor, ending at the first empty one."""
    b = metrics.unique_batches(tables.batch_metrics(spark, root))
    return metrics.take_until_empty(b, 10).select("run_id", "processor", "batch_id", "messages", "seconds")


def performance_test_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Weighted latency and throughput over the polls of a performance test."""
    b = metrics.unique_batches(tables.batch_metrics(spark, root))
    return metrics.rollup_batches(metrics.take_until_empty(b, 10))


def _summary(spark: SparkSession, root: str) -> DataFrame:
    batches = metrics.all_batches(tables.batch_metrics(spark, root), tables.progress_log(spark, root))
    return metrics.summarize_runs(tables.backtest_runs(spark, root), batches)


def backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and processor: messages, mean latency (ms), mean throughput, capture rate and duration."""
    return _summary(spark, root).drop("start_time")


def daily_processor_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily runs, messages, capture rate and throughput per processor."""
    return metrics.daily_processor_stats(_summary(spark, root))


def processor_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Processors ranked by mean throughput within each run."""
    return metrics.compare_processors(_summary(spark, root))


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95 and p99 per-batch latency in ms for each processor."""
    batches = metrics.all_batches(tables.batch_metrics(spark, root), tables.progress_log(spark, root))
    return metrics.latency_percentiles(batches)


def processor_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Fixed time, time per message and messages per one-second trigger of each processor."""
    return metrics.processor_capacity(metrics.all_batches(tables.batch_metrics(spark, root), tables.progress_log(spark, root)))


def _progress(spark: SparkSession, root: str) -> DataFrame:
    return progress.progress_table(tables.progress_log(spark, root))


def progress_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One metrics row per streaming micro-batch."""
    return _progress(spark, root).select(
        "run_id", "processor", "query_id", "query_run_id", "batch_id", "reported_at",
        "messages", "seconds", "latency", "throughput", "dropped_late",
    )


def progress_late_drops(spark: SparkSession, root: str) -> DataFrame:
    """Late rows dropped by the watermark per streaming run and processor."""
    return progress.late_drops(_progress(spark, root))


def state_store_usage(spark: SparkSession, root: str) -> DataFrame:
    """Most state rows and memory per streaming query run."""
    return progress.state_usage(_progress(spark, root))


def watermark_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each micro-batch's watermark trails its newest event time."""
    return progress.watermark_lag(_progress(spark, root))
