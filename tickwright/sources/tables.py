"""Readers for the stored tables of a tick data set: one Parquet table per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.schemas import TABLE_SCHEMAS
from tickwright.sources.topic import read_records


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``, with its known schema when there is one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def tick_feed(spark: SparkSession, root: str) -> DataFrame:
    """Raw records of the tick topic."""
    return read_records(spark, table_path(root, "tick_feed"))


def price_book(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_book")


def tick_returns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tick_returns")


def backtest_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "backtest_runs")


def batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "batch_metrics")


def progress_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "progress_log")
