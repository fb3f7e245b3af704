"""Jobs over the valid ticks of the topic: windows, momentum, averages, bars, quotes and prices.

Ticks are the valid ticks of the topic, each record once, ordered within a symbol
by (ts, partition, offset). Symbols compare exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.money import with_quotes
from tickwright.operators import detectors, lateness, market, prices, sequences, trades, windows
from tickwright.operators.strategies import apply_strategy, run_strategies, strategy_counts, write_strategies
from tickwright.operators.topk import first_per_group
from tickwright.plans.feed import PRICE_COLUMNS, ticks
from tickwright.session import fresh_path
from tickwright.sources import tables
from tickwright.sources.sinks import read_latest, write_table, write_version


def _prices(spark: SparkSession, root: str) -> DataFrame:
    """Ticks for jobs that use only first, last, smallest or largest prices.

    Copies of a record carry the same tick and cannot change those, so they are
    left in and the shuffle that would remove them is saved.
    """
    return ticks(spark, root, columns=PRICE_COLUMNS, unique=False)


def window_open_close(spark: SparkSession, root: str) -> DataFrame:
    """First and last price and tick count per symbol and 30-second window."""
    return windows.window_prices(ticks(spark, root, columns=PRICE_COLUMNS), "30 seconds")


def window_price_lists(spark: SparkSession, root: str) -> DataFrame:
    """All prices per symbol and 30-second window, in tick order."""
    return windows.window_price_lists(ticks(spark, root, columns=PRICE_COLUMNS), "30 seconds")


def window_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Relative open-to-close change of every symbol and 30-second window."""
    return windows.window_price_changes(_prices(spark, root), "30 seconds")


def momentum_events(spark: SparkSession, root: str) -> DataFrame:
    """30-second windows whose move is strictly above 2% either way."""
    return windows.detect_momentum(_prices(spark, root), "30 seconds", 0.02)


def hourly_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Symbols that moved more than 2% within an hour: momentum over 1-hour windows."""
    return windows.detect_momentum(_prices(spark, root), "1 hour", 0.02)


def momentum_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Event and symbol counts for window lengths 30 s, 1 min, 5 min, 1 h and thresholds 0.5% to 5%."""
    return windows.momentum_sweep(_prices(spark, root))


def daily_momentum_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily 30-second momentum events per symbol, with rises and falls."""
    return windows.daily_event_counts(windows.detect_momentum(_prices(spark, root), "30 seconds", 0.02))


def top_daily_movers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the largest open-to-close move each UTC date."""
    day = windows.day_open_close(_prices(spark, root)).filter(F.col("open_price") != 0)
    day = day.withColumn("price_change_pct", windows.price_change(F.col("open_price"), F.col("close_price")))
    order = [F.abs(F.col("price_change_pct")).desc(), F.col("symbol").asc()]
    top = first_per_group(day, ["day"], order, k, rank="rank")
    return top.select(
        "day", F.col("rank").cast("int"), "symbol", "open_price", "close_price", "price_change_pct"
    )


def minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars per symbol."""
    return windows.price_bars(ticks(spark, root, columns=(*PRICE_COLUMNS, "volume")), "1 minute")


def window_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean price, last price and last time per symbol and 10-second window."""
    return windows.window_average(ticks(spark, root, columns=PRICE_COLUMNS), "10 seconds")


def rolling_average(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """Moving average of each symbol's last ``size`` prices, one row per tick, rounded to cents."""
    r = sequences.rolling_average(ticks(spark, root, columns=PRICE_COLUMNS), size)
    return r.select("partition", "offset", "symbol", "ts", "price", "sma")


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's last tick with volume and tick count."""
    return prices.latest_ticks(ticks(spark, root, columns=(*PRICE_COLUMNS, "volume")))


def bid_ask_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Bid and ask 10 basis points either side of every tick's price."""
    return with_quotes(ticks(spark, root, columns=PRICE_COLUMNS), 10)


def quote_board(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest price with bid and ask 10 basis points either side."""
    return prices.quote_board(_prices(spark, root), 10)


def unknown_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Tick symbols with no price-book row of exactly the same text."""
    t = ticks(spark, root, columns=("partition", "offset", "symbol", "ts"))
    return prices.unknown_symbols(t, tables.price_book(spark, root))


def refresh_price_book(spark: SparkSession, root: str) -> DataFrame:
    """The price book rolled forward to each symbol's last positive tick price, written as its next version."""
    path = fresh_path(spark, "price_book")
    write_version(tables.price_book(spark, root), path)
    write_version(prices.refresh_price_book(read_latest(spark, path), _prices(spark, root)), path)
    return read_latest(spark, path)


def compound_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price paths from the price-book start prices and the stored returns, unrounded."""
    return sequences.compound_prices(tables.tick_returns(spark, root), tables.price_book(spark, root))


def compound_prices_stepwise(spark: SparkSession, root: str) -> DataFrame:
    """Price paths rounded to cents at every step."""
    return sequences.compound_prices_stepwise(tables.tick_returns(spark, root), tables.price_book(spark, root))


def keyed_counter_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Each tick numbered by its position in its symbol's sequence."""
    n = sequences.running_count(ticks(spark, root, columns=("partition", "offset", "symbol", "ts")))
    return n.select("partition", "offset", "symbol", "ts", "n")


def large_trade(tick: dict) -> dict | None:
    """Example record strategy: report ticks of 900 shares or more with their notional value."""
    volume = tick.get("volume")
    if volume is None or volume < 900:
        return None
    return {
        "partition": tick["partition"],
        "offset": tick["offset"],
        "symbol": tick["symbol"],
        "ts": tick["ts"],
        "notional": round(tick["price"] * volume, 2),
    }


LARGE_TRADE_SCHEMA = "partition int, offset long, symbol string, ts timestamp, notional double"


def record_strategy(spark: SparkSession, root: str) -> DataFrame:
    """A per-record Python strategy on the ticks: here, large trades and their notional value."""
    t = ticks(spark, root, columns=(*PRICE_COLUMNS, "volume"))
    return apply_strategy(t, large_trade, LARGE_TRADE_SCHEMA)


def fanout_strategies():
    """The three strategies of a default backtest, as DataFrame transforms."""
    return {
        "loop_sma": lambda t: sequences.rolling_average(t, 30),
        "stream_momentum": lambda t: windows.detect_momentum(t, "30 seconds", 0.02),
        "stream_window_avg": lambda t: windows.window_average(t, "10 seconds"),
    }


def strategy_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Input and output rows of each of several strategies that run on the same ticks and write a table of their own."""
    folder = fresh_path(spark, "strategies")
    write_table(ticks(spark, root, columns=PRICE_COLUMNS), f"{folder}/ticks")
    t = spark.read.parquet(f"{folder}/ticks")
    results = run_strategies(t, fanout_strategies())
    write_strategies(results, folder)
    return strategy_counts(t, {name: spark.read.parquet(f"{folder}/{name}") for name in results})


def _stored_prices(spark: SparkSession, root: str) -> DataFrame:
    """The same ticks as a stored table, for jobs that read them several times: the topic is decoded once."""
    path = fresh_path(spark, "prices")
    write_table(_prices(spark, root), path)
    return spark.read.parquet(path)


def momentum_trades(spark: SparkSession, root: str) -> DataFrame:
    """What trades that follow each momentum event would have earned, held for five minutes."""
    stored = _stored_prices(spark, root)
    return trades.momentum_trades(windows.detect_momentum(stored, "30 seconds", 0.02), stored)


def momentum_equity(spark: SparkSession, root: str) -> DataFrame:
    """Worth of all momentum trades minute by minute, with its best level so far, to see how deep losses run on the way."""
    stored = _stored_prices(spark, root)
    made = fresh_path(spark, "trades")
    write_table(trades.momentum_trades(windows.detect_momentum(stored, "30 seconds", 0.02), stored), made)
    return trades.equity_curve(spark.read.parquet(made), stored)


def momentum_walk_forward(spark: SparkSession, root: str) -> DataFrame:
    """What momentum trading earns each date with the settings that did best on the dates before."""
    return trades.walk_forward(_stored_prices(spark, root))


def detector_comparison(spark: SparkSession, root: str) -> DataFrame:
    """How many momentum events and moving-average signals confirm each other, per symbol."""
    path = fresh_path(spark, "prices")
    write_table(ticks(spark, root, columns=PRICE_COLUMNS), path)
    stored = spark.read.parquet(path)
    return detectors.compare_detectors(windows.detect_momentum(stored, "30 seconds", 0.02), detectors.average_signals(stored))


def market_index(spark: SparkSession, root: str) -> DataFrame:
    """Index of all symbols of the price book, minute by minute."""
    return market.market_index(_prices(spark, root), tables.price_book(spark, root))


def event_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Momentum events that late ticks make a live detector miss, invent or misprice."""
    return lateness.reconcile_events(ticks(spark, root, columns=(*PRICE_COLUMNS, "arrival"), unique=False))


def late_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks that arrive behind a 10-second watermark, with their lag."""
    late = lateness.late_ticks(ticks(spark, root, columns=("partition", "offset", "arrival", "symbol", "ts")), "10 seconds")
    return late.select("partition", "offset", "symbol", "ts", "arrival", "lag_seconds")


def lateness_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Ticks, late ticks and worst lag per UTC hour of arrival."""
    return lateness.lateness_by_hour(ticks(spark, root, columns=("partition", "offset", "arrival", "ts")), "10 seconds")


def watermark_drops(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: ticks a 10-second-watermark window query drops as late."""
    return lateness.watermark_drops(ticks(spark, root, columns=("partition", "offset", "arrival", "symbol", "ts")), "10 seconds")



def vwap_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute volume-weighted average prices per symbol."""
    return windows.vwap_bars(ticks(spark, root, columns=(*PRICE_COLUMNS, "volume")), "1 minute")


def late_ticks_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Late ticks and worst lag behind a 10-second watermark per topic partition."""
    t = ticks(spark, root, columns=("partition", "offset", "arrival", "ts"))
    return lateness.late_ticks_by_partition(t, "10 seconds")
