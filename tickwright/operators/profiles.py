"""Sketches of each day's feed that are stored once and merged into figures over any span of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.timeutil import seconds_between, utc_day


def daily_summaries(ticks: DataFrame, distinct_bits: int = 13, delay_size: int = 800) -> DataFrame:
    """Per symbol and UTC date of arrival: ticks, a HyperLogLog sketch of their times and a KLL sketch of their delays.

    ``distinct_bits`` gives about 1.5 % error, ``delay_size`` about 0.4 % of the ranks.
    """
    delay = seconds_between(F.col("arrival"), F.col("ts"))
    return ticks.groupBy("symbol", utc_day(F.col("arrival")).alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.hll_sketch_agg(F.unix_micros("ts"), distinct_bits).alias("times"),
        F.kll_sketch_agg_double(delay, delay_size).alias("delays"),
    )


def trailing_profile(summaries: DataFrame, days: int = 7, quantiles: tuple[int, ...] = (50, 95, 99), delay_size: int = 800) -> DataFrame:
    """Per symbol and day with ticks, figures over that day and the ones before it, ``days`` in all.

    ``approx_unique`` estimates distinct tick times, ``p50_delay`` and so on are quantiles of the delay in seconds. Each summary is
    handed on to the days that it counts for, so ticks are never read again.
    """
    covered = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = summaries.select("symbol", "day", "ticks", "times", "delays", covered.alias("ahead"))
    merged = spread.groupBy("symbol", F.date_add("day", F.col("ahead")).alias("day")).agg(
        F.sum("ticks").alias("ticks"),
        F.hll_sketch_estimate(F.hll_union_agg("times")).alias("approx_unique"),
        F.kll_merge_agg_double("delays", delay_size).alias("delays"),
        F.min("ahead").alias("ahead"),
    )
    figures = [F.kll_sketch_get_quantile_double("delays", F.lit(q / 100)).alias(f"p{q}_delay") for q in quantiles]
    return merged.where("ahead = 0").select("symbol", "day", "ticks", "approx_unique", *figures)
