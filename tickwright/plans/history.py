"""Jobs that write tables to be kept, and work on what is stored: tick history, events by date, the price book, daily summaries.

Each job writes into a fresh folder under the session's checkpoint root and returns what it reads back. The functions
that do the writing take the folder as an argument. They can be run again: on the same input, nothing changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.timeutil import utc_day
from tickwright.operators import profiles
from tickwright.operators.prices import refresh_price_book
from tickwright.operators.windows import detect_momentum
from tickwright.plans.feed import PRICE_COLUMNS, ticks, write_tick_history
from tickwright.schemas import TICK_ORDER
from tickwright.session import fresh_path
from tickwright.sources import tables
from tickwright.sources.sinks import append_new, path_exists, read_latest, read_versions, write_partitions, write_table, write_version

EVENT_SCHEMA = "symbol string, start timestamp, end timestamp, start_price double, end_price double, price_change_pct double"


def write_events_by_date(history: DataFrame, path: str, days: Sequence[dt.date] | None = None) -> None:
    """Find momentum events in a stored tick history and write them by UTC date, for all dates or only for ``days``.

    A date's events replace those of an earlier run, and no other date is touched. A date without events is stored as a
    row without a symbol, so that it replaces an earlier result too; :func:`read_events` leaves such rows out.
    """
    if days is not None:
        history = history.where(F.col("day").isin(list(days)))
    found = detect_momentum(history, "30 seconds", 0.02).withColumn("day", utc_day(F.col("start")))
    empty = history.select("day").distinct().join(found.select("day").distinct(), "day", "left_anti")
    write_partitions(found.unionByName(empty, allowMissingColumns=True), path, "day")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{EVENT_SCHEMA}, day date").parquet(path).where(F.col("symbol").isNotNull())


def momentum_on_history(spark: SparkSession, root: str) -> DataFrame:
    """Momentum events of every date in the written tick history, without decoding the topic again."""
    folder = fresh_path(spark, "momentum_on_history")
    write_tick_history(tables.tick_feed(spark, root), f"{folder}/ticks", f"{folder}/quarantine")
    stored = spark.read.schema("symbol string, ts timestamp, price double, partition int, offset long, day date").parquet(f"{folder}/ticks")
    write_events_by_date(stored, f"{folder}/events")
    return read_events(spark, f"{folder}/events").drop("day")


def add_book_versions(book: DataFrame, prices: DataFrame, path: str) -> None:
    """Roll the price book at ``path`` forward, one new version for each UTC date of ``prices`` that it lacks.

    The first version is ``book`` itself. Dates are taken in order. Only the last price of each symbol and date matters,
    so the ticks are reduced to a change log first, and each version is the one before it with a date's changes.
    Earlier versions are never rewritten, and a refresh that fails leaves the latest one in place.
    """
    spark = book.sparkSession
    if not path_exists(spark, path):
        write_version(book.withColumn("day", F.lit(None).cast("date")), path)
    done = read_latest(spark, path).agg(F.max("day")).first()[0]
    log = fresh_path(spark, "price-changes")
    last = F.max_by(F.struct(*TICK_ORDER, "price"), F.struct(*TICK_ORDER)).alias("last")
    changes = prices.where(F.col("price") > 0).groupBy("symbol", utc_day(F.col("ts")).alias("day")).agg(last)
    changes = changes if done is None else changes.where(F.col("day") > F.lit(done))
    write_table(changes.select("symbol", "last.*", "day"), log)
    stored = spark.read.parquet(log)
    for row in stored.select("day").distinct().orderBy("day").collect():
        changed = stored.where(F.col("day") == F.lit(row.day))
        write_version(refresh_price_book(read_latest(spark, path), changed).withColumn("day", F.lit(row.day)), path)


def price_book_versions(spark: SparkSession, root: str) -> DataFrame:
    """The price book as given and after each date's refresh, every version whole."""
    path = fresh_path(spark, "price_book_versions")
    add_book_versions(tables.price_book(spark, root), ticks(spark, root, columns=PRICE_COLUMNS, unique=False), path)
    return read_versions(spark, path).drop("day")


SUMMARY_SCHEMA = "symbol string, day date, ticks long, times binary, delays binary"
PROFILE_SCHEMA = "symbol string, day date, ticks long, approx_unique long, p50_delay double, p95_delay double, p99_delay double"


def renew_profiles(arrived: DataFrame, folder: str) -> DataFrame:
    """Add the days of ``arrived`` ticks that the tables in ``folder`` lack, and return all weekly profiles.

    A new day is summarised from its ticks, its profile from the summaries of its week. What is stored for earlier days stays
    as it is.
    """
    spark = arrived.sparkSession
    append_new(profiles.daily_summaries(arrived), f"{folder}/summaries", ("day",), partition_by=("day",))
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{folder}/summaries")
    append_new(profiles.trailing_profile(summaries), f"{folder}/profiles", ("day",), partition_by=("day",))
    names = [c.split()[0] for c in PROFILE_SCHEMA.split(", ")]
    return spark.read.schema(PROFILE_SCHEMA).parquet(f"{folder}/profiles").select(*names)


def trailing_week_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tick times and delays of each symbol over seven days, for every day, from stored daily summaries."""
    arrived = ticks(spark, root, columns=("partition", "offset", "symbol", "ts", "arrival"))
    return renew_profiles(arrived, fresh_path(spark, "weekly_profiles"))
