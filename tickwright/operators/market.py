"""An index of the whole market, to tell a symbol's move from everybody's."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.timeutil import duration_micros, utc_day, utc_floor
from tickwright.schemas import TICK_ORDER


def market_index(ticks: DataFrame, book: DataFrame) -> DataFrame:
    """Per minute with ticks: 100 times the mean of price / start price over all symbols of the price book.

    A symbol keeps its last price until its next tick, and counts as 1 before its first. Only changes are added up, so
    no table of all symbols and minutes is built: each symbol gives the change of its ratio in the minutes in which it
    ticks, and the index is the running sum of these. ``traded`` counts those symbols. Copies of a tick change nothing.
    """
    members = book.where((F.col("start_price") > 0) & ~F.isnan("start_price")).select("symbol", "start_price")
    minute = utc_floor(F.col("ts"), duration_micros("1 minute"))
    last = ticks.where(F.col("price") > 0).groupBy("symbol", minute.alias("minute")).agg(F.max_by("price", F.struct(*TICK_ORDER)).alias("price"))
    ratios = last.join(members, "symbol").select("symbol", "minute", (F.col("price") / F.col("start_price")).alias("ratio"))
    before = F.lag("ratio", 1, 1.0).over(Window.partitionBy("symbol").orderBy("minute"))
    minutes = ratios.select("minute", (F.col("ratio") - before).alias("change")).groupBy("minute").agg(F.sum("change").alias("change"), F.count(F.lit(1)).alias("traded"))

    # Running sums within each day, plus those of the days before: a table with one row per day.
    minutes = minutes.withColumn("day", utc_day(F.col("minute")))
    days = minutes.groupBy("day").agg(F.sum("change").alias("change"))
    earlier = F.coalesce(F.sum("change").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    today = F.sum("change").over(Window.partitionBy("day").orderBy("minute"))
    moved = minutes.withColumn("moved", today).join(days.select("day", earlier.alias("earlier")), "day")
    size = members.agg(F.count(F.lit(1))).scalar()
    level = 100 * (1 + (F.col("earlier") + F.col("moved")) / size)
    return moved.select("minute", level.alias("index_level"), "traded")
