"""Processing metrics of backtest runs: per-batch rates, performance-test rollups and run summaries.

Two kinds of processor report batches: in-process processors log one row per
poll (``batch_metrics``), and streaming processors publish progress reports
(``progress_log``, read with :mod:`tickwright.operators.progress`). Both become
rows of (run_id, processor, messages, seconds). Latency is seconds per message
and throughput messages per second, each 0 when its divisor is 0.

Two summaries are kept on purpose: the performance-test rollup is a ratio of
sums, the run summary a mean of per-batch ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.ratios import ratio_or_null, ratio_or_zero
from tickwright.functions.timeutil import seconds_between, utc_day
from tickwright.operators.progress import progress_table
from tickwright.operators.topk import first_per_group

PAIR = ("run_id", "processor")
BATCH_KEY = ("run_id", "processor", "batch_id")


def unique_batches(batch_metrics: DataFrame) -> DataFrame:
    """Poll rows once each: rows equal in (run_id, processor, batch_id) are copies."""
    return batch_metrics.dropDuplicates(list(BATCH_KEY))


def batch_rates(batches: DataFrame) -> DataFrame:
    """Add ``latency`` (seconds per message) and ``throughput`` (messages per second)."""
    return batches.withColumns(
        {
            "latency": ratio_or_zero(F.col("seconds"), F.col("messages")),
            "throughput": ratio_or_zero(F.col("messages"), F.col("seconds")),
        }
    )


def take_until_empty(batches: DataFrame, n: int = 10) -> DataFrame:
    """Per run and processor, the polls a performance test uses.

    Among the ``n`` smallest batch ids, every batch up to and including the first
    empty one (``messages = 0``).
    """
    first = first_per_group(batches, PAIR, ["batch_id"], n).drop("_rank")
    w = Window.partitionBy(*PAIR)
    first_empty = F.min(F.when(F.col("messages") == 0, F.col("batch_id"))).over(w)
    return first.withColumn("_e", first_empty).filter(
        F.col("_e").isNull() | (F.col("batch_id") <= F.col("_e"))
    ).drop("_e")


def rollup_batches(taken: DataFrame) -> DataFrame:
    """Weighted rollup per run and processor: sums, ratio-of-sums rates and the non-empty batch lists."""
    ordered = F.array_sort(F.collect_list(F.struct("batch_id", "messages", "seconds")))
    non_empty = F.filter(ordered, lambda b: b["messages"] > 0)
    agg = taken.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("messages").cast("long").alias("messages"),
        F.sum("seconds").alias("seconds"),
        non_empty.alias("_ne"),
    )
    return agg.select(
        *PAIR,
        "batches",
        "messages",
        "seconds",
        ratio_or_zero(F.col("seconds"), F.col("messages")).alias("latency"),
        ratio_or_zero(F.col("messages"), F.col("seconds")).alias("throughput"),
        F.transform("_ne", lambda b: b["messages"]).alias("batch_sizes"),
        F.transform("_ne", lambda b: b["seconds"]).alias("batch_seconds"),
    )


def all_batches(batch_metrics: DataFrame, progress_log: DataFrame) -> DataFrame:
    """Batches of every processor, in-process polls and streaming micro-batches alike, with their rates."""
    polls = unique_batches(batch_metrics).select(*PAIR, "messages", "seconds")
    micro = progress_table(progress_log).select(*PAIR, "messages", "seconds")
    return batch_rates(polls.unionByName(micro))


def summarize_runs(runs: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per run and processor: batches, messages, mean latency (ms), mean throughput, capture rate.

    A processor with no batches is still reported, with null means. The capture
    rate is processed over produced, in percent, and null when nothing was produced.
    """
    agg = batches.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("messages").cast("long").alias("total_messages"),
        (F.avg("latency") * 1000).alias("avg_latency_ms"),
        F.avg("throughput").alias("avg_throughput"),
    )
    r = runs.select(*PAIR, "start_time", "end_time", "produced")
    j = r.join(agg, list(PAIR), "left")
    total = F.coalesce(F.col("total_messages"), F.lit(0)).cast("long")
    return j.select(
        *PAIR,
        F.coalesce(F.col("batches"), F.lit(0)).cast("long").alias("batches"),
        total.alias("total_messages"),
        "avg_latency_ms",
        "avg_throughput",
        (ratio_or_null(total, F.col("produced")) * 100).alias("capture_rate"),
        seconds_between(F.col("end_time"), F.col("start_time")).alias("duration_seconds"),
        "start_time",
    )


def daily_processor_stats(summary: DataFrame) -> DataFrame:
    """Per processor and UTC date of the run start: runs, messages, mean capture rate and throughput."""
    return summary.groupBy("processor", utc_day(F.col("start_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("total_messages").cast("long").alias("total_messages"),
        F.avg("capture_rate").alias("mean_capture_rate"),
        F.avg("avg_throughput").alias("mean_throughput"),
    )


def compare_processors(summary: DataFrame) -> DataFrame:
    """Rank processors within each run by mean throughput and relate each to the run's fastest."""
    w = Window.partitionBy("run_id").orderBy(F.col("avg_throughput").desc_nulls_last(), F.col("processor").asc())
    best = F.max("avg_throughput").over(Window.partitionBy("run_id"))
    return summary.select(
        "run_id",
        "processor",
        F.row_number().over(w).alias("rank"),
        "avg_throughput",
        ratio_or_null(F.col("avg_throughput"), best).alias("ratio_to_best"),
    )


def latency_percentiles(batches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of per-batch latency (ms) per processor.

    ``percentile_approx`` merges per-partition sketches, so a busy processor is
    not gathered onto one task; its rank error is at most ``1 / accuracy``.
    """
    lat = batches.filter(F.col("messages") > 0).withColumn(
        "_ms", F.col("seconds") * 1000 / F.col("messages")
    )
    agg = lat.groupBy("processor").agg(
        F.count(F.lit(1)).alias("batches"),
        F.percentile_approx("_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "processor",
        "batches",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def processor_capacity(batches: DataFrame, trigger_seconds: float = 1.0) -> DataFrame:
    """What a batch costs each processor: a fixed time, a time per message, and the messages that fit into one trigger.

    A least-squares line through all measured batches gives both times. A batch without messages or with no finite time above zero
    counts as not measured. Times are null if all batches have the same size; the capacity is null too if larger batches don't take longer.
    """
    y, x = F.col("seconds"), F.col("messages")
    measured = batches.where((x > 0) & (y > 0) & (y < float("inf")))
    varied = F.min(x) < F.max(x)
    line = measured.groupBy("processor").agg(
        F.count("*").alias("batches"),
        F.when(varied, F.regr_intercept(y, x)).alias("fixed_seconds"),
        F.when(varied, F.regr_slope(y, x)).alias("seconds_per_message"),
    )
    room = F.greatest(F.lit(trigger_seconds) - F.col("fixed_seconds"), F.lit(0.0))
    return line.withColumn("capacity", F.when(F.col("seconds_per_message") > 0, room / F.col("seconds_per_message")))
