"""Trades that follow momentum events, and the search for the next tick that they need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.timeutil import duration_micros, utc_day, utc_floor
from tickwright.operators.sequences import DEFAULT_BUCKET_ROWS, with_bucket
from tickwright.operators.windows import SWEEP_SECONDS, SWEEP_THRESHOLDS, filter_moves, nested_windows, price_change
from tickwright.schemas import TICK_ORDER


def later(time: Column, duration: str) -> Column:
    """``time`` plus a duration such as ``"10 seconds"``."""
    return F.timestamp_micros(F.unix_micros(time) + duration_micros(duration))


def next_ticks(
    requests: DataFrame,
    ticks: DataFrame,
    at: Column,
    name: str,
    *,
    bucket: str = "1 hour",
    bucket_rows: int | None = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add to each request the first tick of its symbol at or after the time ``at``, as a struct ``name`` of ts and price.

    Null where no such tick exists or ``at`` is null. Requests and ticks are laid into one sequence per symbol, which is
    cut into time buckets, finer where a symbol is busy. A request behind the last tick of its bucket takes
    the first tick of a later one, from a table with one row per bucket.
    """
    order = F.struct(*TICK_ORDER)
    rows = ticks.select("symbol", *TICK_ORDER, F.struct("ts", "price").alias("_tick")).unionByName(
        requests.select("symbol", at.alias("ts"), F.struct(*requests.columns).alias("_request")), allowMissingColumns=True
    )
    rows = with_bucket(rows, "ts", bucket, bucket_rows=bucket_rows)
    # Backwards in time, the last tick passed is the next one; requests stand behind the ticks of their own time.
    back = Window.partitionBy("symbol", "_b").orderBy(*[F.col(c).desc_nulls_last() for c in TICK_ORDER])
    rows = rows.withColumn("_next", F.last("_tick", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min_by("_tick", F.when(F.col("_tick").isNotNull(), order)).alias("_first")
    buckets = Window.partitionBy("symbol").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("symbol", "_b").agg(first).select("symbol", "_b", F.last("_first", ignorenulls=True).over(buckets).alias("_later"))
    found = rows.where(F.col("_request").isNotNull()).join(carried, ["symbol", "_b"], "left")
    return found.select("_request.*", F.coalesce("_next", "_later").alias(name))


def momentum_trades(
    events: DataFrame, ticks: DataFrame, reaction: str = "10 seconds", holding: str = "5 minutes", keep: Sequence[str] = (), **cut
) -> DataFrame:
    """One trade per momentum event, in its direction: entered ``reaction`` after the window's end, left ``holding`` later.

    Both happen at the first tick with a positive price from then on, on the event's UTC date; without such a tick the columns
    are null. ``profit`` is the relative gain without costs. ``keep`` names columns of the events to keep; ``cut`` is
    passed to :func:`next_ticks`.
    """
    priced = ticks.where(F.col("price") > 0)

    def same_day(tick: str) -> Column:
        return F.when(utc_day(F.col(f"{tick}.ts")) == utc_day(F.col("start")), F.col(tick))

    side = F.when(F.col("price_change_pct") > 0, "buy").otherwise("sell")
    trades = next_ticks(events.select("symbol", "start", "end", side.alias("side"), *keep), priced, later(F.col("end"), reaction), "entry", **cut)
    trades = trades.withColumn("entry", same_day("entry"))
    trades = next_ticks(trades, priced, later(F.col("entry.ts"), holding), "exit", **cut).withColumn("exit", same_day("exit"))
    gain = (F.col("exit.price") - F.col("entry.price")) / F.col("entry.price")
    return trades.select(
        "symbol",
        "start",
        "side",
        F.col("entry.ts").alias("entry_ts"),
        F.col("entry.price").alias("entry_price"),
        F.col("exit.ts").alias("exit_ts"),
        F.col("exit.price").alias("exit_price"),
        F.when(F.col("side") == "buy", gain).otherwise(-gain).alias("profit"),
        *keep,
    )


def walk_forward(
    ticks: DataFrame, windows_seconds: Sequence[int] = SWEEP_SECONDS, thresholds: Sequence[float] = SWEEP_THRESHOLDS, **cut
) -> DataFrame:
    """Per UTC date with priced ticks: the settings that earned most on all earlier dates, and what they earn on this one.

    Every pair of window length and threshold trades as in :func:`momentum_trades`; trades without an exit don't count.
    Totals within 1e-9 of the best are ties, which go to the shorter window, then the smaller threshold. The first date has no settings.
    A window's trade is the same for every threshold that its move exceeds, so each is looked up once.
    """
    wins = nested_windows(ticks, windows_seconds).withColumn("price_change_pct", price_change(F.col("start_price"), F.col("end_price")))
    events = filter_moves(wins, min(thresholds)).withColumns(
        {"end": F.timestamp_micros(F.col("start") + 1_000_000 * F.col("window_seconds")), "start": F.timestamp_micros("start")}
    )
    made = momentum_trades(events, ticks, keep=("window_seconds", "price_change_pct"), **cut).where(F.col("profit").isNotNull())
    levels = F.array(*[F.lit(float(t)) for t in thresholds])
    exceeded = F.filter(levels, lambda t: F.abs("price_change_pct") > t)
    earned = made.select(utc_day(F.col("start")).alias("day"), "window_seconds", F.explode(exceeded).alias("threshold"), "profit")

    # Settings without a trade on a date still have a total: a row of zero for each date and pair.
    days = ticks.where(F.col("price") > 0).select(utc_day(F.col("ts")).alias("day")).distinct()
    lengths = F.array(*[F.lit(int(w)).cast("long") for w in windows_seconds])
    grid = days.select("day", F.explode(lengths).alias("window_seconds")).select("*", F.explode(levels).alias("threshold"), F.lit(None).cast("double").alias("profit"))
    daily = earned.unionByName(grid).groupBy("day", "window_seconds", "threshold").agg(
        F.count("profit").alias("trades"), F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit")
    )
    earlier = Window.partitionBy("window_seconds", "threshold").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = daily.withColumn("total", F.sum("profit").over(earlier)).groupBy("day").agg(
        F.max("total").alias("best"), F.collect_list(F.struct("window_seconds", "threshold", "trades", "profit", "total")).alias("pairs")
    )
    chosen = F.array_min(F.filter("pairs", lambda p: p["total"] > F.col("best") - 1e-9))
    return per_day.withColumn("chosen", chosen).select("day", *[f"chosen.{c}" for c in ("window_seconds", "threshold", "trades", "profit")])


def equity_curve(trades: DataFrame, ticks: DataFrame, holding: str = "5 minutes") -> DataFrame:
    """Worth of all ``trades`` (stake 1 each) at the end of every minute with a priced tick, trades open then, and the best worth so far.

    An open trade is valued at its symbol's latest price of the date. ``holding`` is what the trades were made with: from
    then until its exit a symbol has no tick, so a trade's worth changes in few minutes. These changes are added up, and no table of trades and minutes is built.
    """
    minute = duration_micros("1 minute")
    closes = ticks.where(F.col("price") > 0).groupBy("symbol", utc_floor(F.col("ts"), minute).alias("minute")).agg(
        F.max_by("price", F.struct(*TICK_ORDER)).alias("close")
    )
    entered = trades.where(F.col("entry_ts").isNotNull()).withColumns(
        {"first": utc_floor(F.col("entry_ts"), minute), "left": utc_floor(F.col("exit_ts"), minute)}
    )
    held = F.sequence("first", utc_floor(later(F.col("entry_ts"), holding), minute), F.expr("INTERVAL 1 MINUTE"))
    gain = (F.col("close") - F.col("entry_price")) / F.col("entry_price")
    valued = (
        entered.withColumn("minute", F.explode(held))
        .where((utc_day(F.col("minute")) == utc_day(F.col("start"))) & (F.col("left").isNull() | (F.col("minute") < F.col("left"))))
        .join(closes, ["symbol", "minute"])
        .select("symbol", "start", "minute", F.when(F.col("side") == "buy", gain).otherwise(-gain).alias("worth"), (F.col("minute") == F.col("first")).cast("long").alias("opened"))
    )
    closed = entered.where(F.col("left").isNotNull()).select("symbol", "start", F.col("left").alias("minute"), F.col("profit").alias("worth"), F.lit(-1).cast("long").alias("opened"))
    before = F.lag("worth", 1, 0.0).over(Window.partitionBy("symbol", "start").orderBy("minute"))
    changes = valued.unionByName(closed).select("minute", (F.col("worth") - before).alias("change"), "opened")
    quiet = closes.select("minute", F.lit(0.0).alias("change"), F.lit(0).cast("long").alias("opened"))
    minutes = changes.unionByName(quiet).groupBy("minute").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))

    # Running values within each day, continued from those of the days before: a table with one row per day.
    minutes = minutes.withColumn("day", utc_day(F.col("minute")))
    today = Window.partitionBy("day").orderBy("minute")
    past = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def carried(value: Column, name: str) -> Column:
        return F.coalesce(value.over(past), F.lit(0)).alias(name)

    days = minutes.groupBy("day").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
    days = days.select("day", carried(F.sum("change"), "equity_before"), carried(F.sum("opened"), "open_before"))
    levels = minutes.withColumns({"change": F.sum("change").over(today), "opened": F.sum("opened").over(today)}).join(days, "day")
    levels = levels.select("day", "minute", (F.col("equity_before") + F.col("change")).alias("equity"), (F.col("open_before") + F.col("opened")).alias("open_trades"))
    peaks = levels.groupBy("day").agg(F.max("equity").alias("peak"))
    peaks = peaks.select("day", carried(F.max("peak"), "peak_before"))
    peak = F.greatest(F.lit(0.0), F.col("peak_before"), F.max("equity").over(today))
    return levels.join(peaks, "day").select("minute", "equity", "open_trades", peak.alias("peak"))
