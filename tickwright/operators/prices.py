"""Latest prices, quote boards, the price book and its checks against the feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.money import with_quotes
from tickwright.schemas import TICK_ORDER


def latest_ticks(ticks: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Each symbol's last tick in event order (ts, price, volume) and its tick count."""
    o = F.struct(*[F.col(c) for c in order])
    agg = ticks.groupBy("symbol").agg(
        F.max_by(F.struct("ts", "price", "volume"), o).alias("_last"), F.count(F.lit(1)).alias("ticks")
    )
    return agg.select("symbol", "_last.ts", "_last.price", "_last.volume", "ticks")


def quote_board(ticks: DataFrame, half_spread_bps: int = 10, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Each symbol's latest price with bid and ask ``half_spread_bps`` either side."""
    o = F.struct(*[F.col(c) for c in order])
    last = ticks.groupBy("symbol").agg(F.max_by(F.struct("ts", "price"), o).alias("_last"))
    return with_quotes(last.select("symbol", "_last.ts", "_last.price"), half_spread_bps)


def unknown_symbols(ticks: DataFrame, book: DataFrame) -> DataFrame:
    """Symbols that tick but have no price-book row of exactly the same text, with their span.

    The ticks are aggregated per symbol before the anti join, so the join sees one
    row per symbol on each side.
    """
    per_symbol = ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return per_symbol.join(book.select("symbol"), "symbol", "left_anti")


def refresh_price_book(book: DataFrame, ticks: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Upsert each symbol's start price with its last positive tick price; other symbols stay as they were."""
    o = F.struct(*[F.col(c) for c in order])
    last = (
        ticks.filter(F.col("price") > 0)
        .groupBy("symbol")
        .agg(F.max_by(F.struct("ts", "price"), o).alias("_l"))
        .select("symbol", F.col("_l.price").alias("_p"), F.col("_l.ts").alias("_t"))
    )
    merged = book.select("symbol", "start_price", "updated_at").join(last, "symbol", "full_outer")
    return merged.select(
        "symbol",
        F.coalesce("_p", "start_price").alias("start_price"),
        F.coalesce("_t", "updated_at").alias("updated_at"),
    )
