"""Tumbling event-time window aggregates over ticks: open and close, momentum, averages and bars.

Every function takes a tick DataFrame with ``symbol``, ``ts``, ``price`` and the
tie-break columns of ``order`` and returns a DataFrame, on tables and on
watermarked streams alike. Windows are half-open ``[start, end)`` and aligned to
the epoch. First and last mean smallest and largest in ``order`` (event time,
then partition and offset), never arrival order, so results do not depend on how
the input is split or ordered. All aggregates are partial (map-side) aggregates,
so a hot symbol costs one row per window and map task in the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.ratios import ratio_or_null
from tickwright.functions.timeutil import utc_day
from tickwright.schemas import TICK_ORDER


def _order(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _bounds(df: DataFrame) -> list[Column]:
    return [F.col("window.start").alias("start"), F.col("window.end").alias("end")]


def window_prices(
    ticks: DataFrame,
    window: str = "30 seconds",
    *,
    with_count: bool = True,
    with_prices: bool = False,
    order: Sequence[str] = TICK_ORDER,
    key: str = "symbol",
) -> DataFrame:
    """Open (first) and close (last) price per symbol and window, optionally the count and full price list.

    The price list grows with the window, so it is off unless asked for.
    """
    o = _order(order)
    aggs = [F.min_by("price", o).alias("start_price"), F.max_by("price", o).alias("end_price")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("ticks"))
    if with_prices:
        aggs.append(F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col("price")))).alias("_pl"))
    out = ticks.groupBy(key, F.window("ts", window).alias("window")).agg(*aggs)
    cols = [F.col(key), *_bounds(out), "start_price", "end_price"]
    if with_count:
        cols.append("ticks")
    if with_prices:
        cols.append(F.transform("_pl", lambda s: s["price"]).alias("prices"))
    return out.select(*cols)


def window_price_lists(ticks: DataFrame, window: str = "30 seconds", order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """All prices per symbol and window in tick order, repeats kept."""
    o = [F.col(c) for c in order]
    out = ticks.groupBy("symbol", F.window("ts", window).alias("window")).agg(
        F.array_sort(F.collect_list(F.struct(*o, F.col("price")))).alias("_pl")
    )
    return out.select("symbol", *_bounds(out), F.transform("_pl", lambda s: s["price"]).alias("prices"))


def price_change(start: Column, end: Column) -> Column:
    """Relative move ``(end - start) / start`` as a fraction; null when ``start`` is 0."""
    return ratio_or_null(end - start, start)


def window_price_changes(ticks: DataFrame, window: str = "30 seconds", order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Open, close and relative change for every symbol and window, with no threshold."""
    oc = window_prices(ticks, window, with_count=False, order=order)
    return oc.withColumn("price_change_pct", price_change(F.col("start_price"), F.col("end_price")))


def filter_moves(changes: DataFrame, threshold: float = 0.02, column: str = "price_change_pct") -> DataFrame:
    """Keep rises and falls strictly larger than ``threshold``; null and NaN changes never pass."""
    c = F.col(column)
    return changes.filter(c.isNotNull() & ~F.isnan(c) & (F.abs(c) > F.lit(threshold)))


def detect_momentum(
    ticks: DataFrame, window: str = "30 seconds", threshold: float = 0.02, order: Sequence[str] = TICK_ORDER
) -> DataFrame:
    """Momentum events: windows whose open-to-close move is strictly above ``threshold`` either way.

    Only the end points matter, so a spike that returns to the opening price does
    not fire, and a zero opening price never does.
    """
    return filter_moves(window_price_changes(ticks, window, order), threshold).select(
        "symbol", "start", "end", "start_price", "end_price", "price_change_pct"
    )


SWEEP_SECONDS = (30, 60, 300, 3600)
SWEEP_THRESHOLDS = (0.005, 0.01, 0.02, 0.05)


def nested_windows(ticks: DataFrame, windows_seconds: Sequence[int] = SWEEP_SECONDS, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """First and last price per symbol and window, for several window lengths at once; ``start`` is in epoch microseconds.

    Only the finest windows (the greatest common divisor of the lengths) are built
    from the ticks. Epoch-aligned windows nest, so every longer window's open is
    the open of its first finer window and its close the close of its last: the
    other lengths are rolled up from the much smaller table of finer windows.
    """
    lengths = [int(w) for w in windows_seconds]
    base = math.gcd(*lengths)
    fine = window_prices(ticks, f"{base} seconds", with_count=False, order=order).select(
        "symbol", F.unix_micros("start").alias("_s"), "start_price", "end_price"
    )
    s = F.col("_s")
    tags = F.array(*[F.struct(F.lit(w).cast("long").alias("w"), (s - F.pmod(s, F.lit(w * 1_000_000))).alias("s")) for w in lengths])
    tagged = fine.select("symbol", "_s", "start_price", "end_price", F.explode(tags).alias("_win"))
    return tagged.groupBy("symbol", F.col("_win.w").alias("window_seconds"), F.col("_win.s").alias("start")).agg(
        F.min_by("start_price", "_s").alias("start_price"), F.max_by("end_price", "_s").alias("end_price")
    )


def momentum_sweep(
    ticks: DataFrame,
    windows_seconds: Sequence[int] = SWEEP_SECONDS,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
    order: Sequence[str] = TICK_ORDER,
) -> DataFrame:
    """Event and symbol counts for every window length and threshold."""
    lengths = [int(w) for w in windows_seconds]
    wins = nested_windows(ticks, lengths, order)
    ch = price_change(F.col("start_price"), F.col("end_price"))
    ok = ch.isNotNull() & ~F.isnan(ch)
    per_symbol = wins.groupBy("window_seconds", "symbol").agg(
        *[
            F.sum(F.when(ok & (F.abs(ch) > F.lit(t)), 1).otherwise(0)).alias(f"e{i}")
            for i, t in enumerate(thresholds)
        ]
    )
    per_window = per_symbol.groupBy("window_seconds").agg(
        *[F.sum(f"e{i}").alias(f"e{i}") for i in range(len(thresholds))],
        *[F.sum(F.when(F.col(f"e{i}") > 0, 1).otherwise(0)).alias(f"s{i}") for i in range(len(thresholds))],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(float(t)).alias("threshold"),
                    F.col(f"e{i}").cast("long").alias("events"),
                    F.col(f"s{i}").cast("long").alias("symbols"),
                )
                for i, t in enumerate(thresholds)
            ]
        )
    )
    out = per_window.select("window_seconds", rows.alias("r"))
    # Window lengths with no ticks at all still get their rows, with zero counts.
    grid = ticks.sparkSession.createDataFrame(
        [(w, float(t)) for w in lengths for t in thresholds], "window_seconds long, threshold double"
    )
    counted = out.select("window_seconds", "r.threshold", "r.events", "r.symbols")
    return grid.join(counted, ["window_seconds", "threshold"], "left").select(
        "window_seconds",
        "threshold",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("symbols", F.lit(0)).cast("long").alias("symbols"),
    )


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events per symbol and UTC date of the window start, split into rises and falls."""
    ch = F.col("price_change_pct")
    return events.groupBy("symbol", utc_day(F.col("start")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(ch > 0, 1).otherwise(0)).cast("long").alias("rises"),
        F.sum(F.when(ch < 0, 1).otherwise(0)).cast("long").alias("falls"),
    )


def window_average(ticks: DataFrame, window: str | Column = "10 seconds", order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Mean price per symbol and window (unrounded, repeats counted) with the last price and its time.

    ``window`` is a length, or a column with each tick's window.
    """
    o = _order(order)
    bounds = F.window("ts", window) if isinstance(window, str) else window
    out = ticks.groupBy("symbol", bounds.alias("window")).agg(
        F.max_by("price", o).alias("price"), F.max("ts").alias("last_ts"), F.avg("price").alias("sma")
    )
    return out.select("symbol", *_bounds(out), F.col("last_ts").alias("ts"), "price", "sma")


def price_bars(ticks: DataFrame, window: str = "1 minute", order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Open, high, low, close, mean, tick count and summed volume per symbol and window."""
    o = _order(order)
    out = ticks.groupBy("symbol", F.window("ts", window).alias("window")).agg(
        F.min_by("price", o).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", o).alias("close"),
        F.avg("price").alias("mean_price"),
        F.count(F.lit(1)).alias("ticks"),
        F.sum(F.col("volume").cast("long")).alias("volume"),
    )
    return out.select("symbol", *_bounds(out), "open", "high", "low", "close", "mean_price", "ticks", "volume")


def day_open_close(ticks: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """First and last price per symbol and UTC date."""
    o = _order(order)
    return ticks.groupBy("symbol", utc_day(F.col("ts")).alias("day")).agg(
        F.min_by("price", o).alias("open_price"), F.max_by("price", o).alias("close_price")
    )


def vwap_bars(ticks: DataFrame, window: str = "1 minute") -> DataFrame:
    """Volume-weighted average price per symbol and window, over ticks that carry a volume.

    ``vwap`` is sum(price x volume) / sum(volume); windows whose ticks have no volume
    give no row.
    """
    t = ticks.filter(F.col("volume").isNotNull() & (F.col("volume") > 0))
    out = t.groupBy("symbol", F.window("ts", window).alias("window")).agg(
        F.sum(F.col("price") * F.col("volume")).alias("_pv"),
        F.sum(F.col("volume").cast("long")).alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return out.select("symbol", *_bounds(out), (F.col("_pv") / F.col("volume")).alias("vwap"), "volume", "ticks")
