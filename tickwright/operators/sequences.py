"""Per-symbol sequence scans that stay parallel when one symbol holds a large share of all rows.

A plain ``Window.partitionBy("symbol")`` sends every tick of a symbol to one task.
Here each symbol's ticks are cut into time buckets of ``bucket`` length and the
window runs per (symbol, bucket); what crosses a bucket boundary is carried in
exactly:

* moving sums take a *halo*, the last ``size - 1`` ticks before the bucket, built
  from the tails of earlier buckets (at most ``size - 1`` rows per bucket);
* running counts and products add the totals of earlier buckets, from a table
  with one row per bucket.

Buckets adapt to the data: a per-(symbol, bucket) count, a small partial
aggregation, splits any bucket holding more than ``bucket_rows`` ticks into a
power-of-two number of equal time slices, so a burst that fills one hour is
still spread over many tasks. Results are exact for any bucketing; it only sets
how much work one task gets. The carried tables grow with the number of buckets,
not with ticks.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Context, Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.functions.money import div_half_up, from_cents, to_cents
from tickwright.functions.timeutil import duration_micros, floor_div
from tickwright.operators.topk import first_per_group
from tickwright.schemas import RETURN_ORDER, TICK_ORDER

DEFAULT_BUCKET = "1 day"
DEFAULT_BUCKET_ROWS = 2_000_000
_MAX_SPLIT_BITS = 20


def with_bucket(
    df: DataFrame, time_col: str, bucket: str, key: str = "symbol", bucket_rows: int | None = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Add ``_b``, a bucket id that rises with time within each key.

    The id is the time bucket of length ``bucket``, shifted left, plus the slice
    within it when the (key, bucket) holds more than ``bucket_rows`` rows.
    """
    width = duration_micros(bucket)
    m = F.unix_micros(F.col(time_col))
    coarse = floor_div(m, width)
    t = df.withColumn("_cb", coarse)
    if not bucket_rows:
        return t.withColumnRenamed("_cb", "_b")
    # Only buckets that are cut get a row. These are few for any input, so all rows can meet them without a shuffle.
    counts = t.groupBy(key, "_cb").agg(F.count(F.lit(1)).alias("_cnt")).where(F.col("_cnt") > bucket_rows)
    bits = F.least(F.ceil(F.log2(F.greatest(F.col("_cnt") / F.lit(bucket_rows), F.lit(1.0)))), F.lit(_MAX_SPLIT_BITS))
    counts = counts.select(F.col(key).alias("_key"), F.col("_cb").alias("_key_cb"), bits.cast("int").alias("_bits"))
    # Plain equality would filter nulls on one side only, and Spark would then read and decode the rows once per side.
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_cb").eqNullSafe(F.col("_key_cb"))
    t = t.join(F.broadcast(counts), same, "left").drop("_key", "_key_cb").fillna(0, ["_bits"])
    slice_width = F.greatest(F.lit(width) / F.pow(F.lit(2.0), F.col("_bits")), F.lit(1.0))
    within = F.least(F.floor((m - F.col("_cb") * F.lit(width)) / slice_width), F.pow(F.lit(2), F.col("_bits")) - 1)
    b = F.shiftleft(F.col("_cb"), _MAX_SPLIT_BITS) + within.cast("long")
    return t.withColumn("_b", b.cast("long")).drop("_cb", "_bits")


def rolling_sum(
    df: DataFrame,
    value: str,
    size: int,
    *,
    key: str = "symbol",
    order: Sequence[str] = TICK_ORDER,
    time_col: str = "ts",
    bucket: str = DEFAULT_BUCKET,
    bucket_rows: int | None = DEFAULT_BUCKET_ROWS,
    carry: DataFrame | None = None,
) -> DataFrame:
    """Sum and count of ``value`` over each row's last ``size`` rows of its key, itself included.

    Adds ``_sum`` and ``_count`` (fewer than ``size`` while the key warms up).
    ``value`` should be an exact type such as whole cents. ``carry`` holds values
    that come before all rows of ``df``, as (key, ``_ci`` position, value) with at
    most ``size - 1`` rows per key, such as the tail of an earlier micro-batch.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    t = with_bucket(df, time_col, bucket, key, bucket_rows)
    part = Window.partitionBy(key, "_b")
    w = part.orderBy(*order)
    t = t.withColumns(
        {
            "_rn": F.row_number().over(w),
            "_sum": F.sum(value).over(w.rowsBetween(1 - size, 0)),
        }
    ).withColumn("_n", F.count(F.lit(1)).over(part))
    inside = t.filter(F.col("_rn") >= size).withColumn("_count", F.lit(size).cast("long"))
    if size == 1:
        return inside.drop("_b", "_rn", "_n")
    # The last size-1 rows of every bucket; the halo of a bucket is the size-1
    # tail rows of the same key just before it.
    tails = t.filter(F.col("_rn") > F.col("_n") - (size - 1)).select(key, "_b", *order, value, "_rn", "_n")
    tails = tails.withColumns({"_grp": F.lit(1), "_ci": F.lit(0).cast("long")})
    if carry is not None:
        c = carry.select(
            key,
            F.lit(-(2**62)).cast("long").alias("_b"),
            *[F.lit(None).cast(df.schema[o].dataType).alias(o) for o in order],
            F.col(value).cast(df.schema[value].dataType).alias(value),
            F.col("_ci").cast("int").alias("_rn"),
            F.lit(size - 1).cast("long").alias("_n"),
            F.lit(0).alias("_grp"),
            F.col("_ci").cast("long").alias("_ci"),
        )
        tails = c.unionByName(tails)
    tw = Window.partitionBy(key).orderBy("_grp", "_ci", *order)
    halo = (
        tails.withColumn("_h", F.collect_list(value).over(tw.rowsBetween(1 - size, -1)))
        .filter(F.col("_rn") == F.greatest(F.lit(1), F.col("_n") - (size - 2)))
        .select(key, "_b", "_h")
    )
    early = t.filter(F.col("_rn") < size).join(halo, [key, "_b"], "left")
    need = F.lit(size) - F.col("_rn")
    h = F.coalesce(F.col("_h"), F.array().cast(T.ArrayType(df.schema[value].dataType)))
    take = F.slice(h, F.greatest(F.size(h) - need + 1, F.lit(1)), need)
    early = early.withColumns(
        {
            "_sum": F.col("_sum") + F.aggregate(take, F.lit(0).cast(df.schema[value].dataType), lambda a, x: a + x),
            "_count": (F.col("_rn") + F.size(take)).cast("long"),
        }
    ).drop("_h")
    return inside.unionByName(early).drop("_b", "_rn", "_n")


def rolling_average(
    ticks: DataFrame,
    size: int = 10,
    *,
    key: str = "symbol",
    order: Sequence[str] = TICK_ORDER,
    bucket: str = DEFAULT_BUCKET,
    bucket_rows: int | None = DEFAULT_BUCKET_ROWS,
    scale: int = 2,
    carry: DataFrame | None = None,
) -> DataFrame:
    """Moving average of each key's last ``size`` prices, one row per tick, as ``sma``.

    Computed on whole cents and rounded half up, so 0.12 and 0.13 average to 0.13.
    While fewer than ``size`` ticks exist it averages those there are. ``carry``
    gives earlier prices in cents, as in :func:`rolling_sum`, column ``_c``.
    """
    df = ticks.withColumn("_c", to_cents(F.col("price"), scale))
    r = rolling_sum(df, "_c", size, key=key, order=order, bucket=bucket, bucket_rows=bucket_rows, carry=carry)
    return r.withColumn("sma", from_cents(div_half_up(F.col("_sum"), F.col("_count")), scale)).drop(
        "_c", "_sum", "_count"
    )


def last_values(
    df: DataFrame,
    value: str,
    k: int,
    *,
    key: str = "symbol",
    order: Sequence[str] = TICK_ORDER,
    carry: DataFrame | None = None,
) -> DataFrame:
    """The last ``k`` values of every key, after any ``carry``, as (key, ``_ci`` 1..k, value).

    The rows are first cut to the last ``k`` of each (key, partition) with a
    salted pre-ranking, so a hot key is never ranked in one task.
    """
    rows = df.select(key, *order, value).withColumns({"_grp": F.lit(1), "_ci": F.lit(0).cast("long")})
    if carry is not None:
        c = carry.select(
            key,
            *[F.lit(None).cast(df.schema[o].dataType).alias(o) for o in order],
            F.col(value).cast(df.schema[value].dataType).alias(value),
            F.lit(0).alias("_grp"),
            F.col("_ci").cast("long").alias("_ci"),
        )
        rows = c.unionByName(rows)
    desc = [F.col("_grp").desc(), F.col("_ci").desc(), *[F.col(o).desc() for o in order]]
    last = first_per_group(rows, [key], desc, k, rank="_r")
    return last.select(key, (F.lit(k + 1) - F.col("_r")).cast("long").alias("_ci"), value)


def _bucket_totals(t: DataFrame, key: str, agg, name: str, identity) -> DataFrame:
    """Per (key, bucket) total, and the running total of all earlier buckets of the key."""
    totals = t.groupBy(key, "_b").agg(agg.alias("_tot"))
    bw = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    if name == "_before_n":
        before = F.sum("_tot").over(bw)
    else:
        before = F.product("_tot").over(bw)
    return totals.withColumn(name, F.coalesce(before, F.lit(identity))).drop("_tot")


def running_count(
    df: DataFrame,
    *,
    key: str = "symbol",
    order: Sequence[str] = TICK_ORDER,
    time_col: str = "ts",
    bucket: str = DEFAULT_BUCKET,
    bucket_rows: int | None = DEFAULT_BUCKET_ROWS,
    name: str = "n",
) -> DataFrame:
    """1-based position of each row among its key's rows in ``order``."""
    t = with_bucket(df, time_col, bucket, key, bucket_rows)
    t = t.withColumn("_rn", F.row_number().over(Window.partitionBy(key, "_b").orderBy(*order)))
    before = _bucket_totals(t, key, F.count(F.lit(1)), "_before_n", 0)
    return (
        t.join(before, [key, "_b"], "left")
        .withColumn(name, (F.col("_rn") + F.coalesce("_before_n", F.lit(0))).cast("long"))
        .drop("_b", "_rn", "_before_n")
    )


def running_product(
    df: DataFrame,
    factor: str,
    *,
    key: str = "symbol",
    order: Sequence[str] = RETURN_ORDER,
    time_col: str = "ts",
    bucket: str = DEFAULT_BUCKET,
    bucket_rows: int | None = DEFAULT_BUCKET_ROWS,
    name: str = "_prod",
) -> DataFrame:
    """Product of ``factor`` over each key's rows up to and including this one, in ``order``."""
    t = with_bucket(df, time_col, bucket, key, bucket_rows)
    w = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("_local", F.product(F.col(factor)).over(w))
    before = _bucket_totals(t, key, F.product(F.col(factor)), "_before_p", 1.0)
    return (
        t.join(before, [key, "_b"], "left")
        .withColumn(name, F.coalesce("_before_p", F.lit(1.0)) * F.col("_local"))
        .drop("_b", "_local", "_before_p")
    )


def clean_returns(returns: DataFrame) -> DataFrame:
    """Stored returns with full copies removed and null returns skipped.

    Rows equal in ``seq`` are full copies, so removing repeated rows removes them
    with a hash aggregation.
    """
    return returns.select("symbol", "ts", "seq", "ret").filter(F.col("ret").isNotNull()).distinct()


def compound_prices(
    returns: DataFrame,
    start_prices: DataFrame,
    *,
    bucket: str = DEFAULT_BUCKET,
    bucket_rows: int | None = DEFAULT_BUCKET_ROWS,
    order: Sequence[str] = RETURN_ORDER,
) -> DataFrame:
    """Price path per symbol: start price times the product of ``1 + ret`` up to each row, unrounded.

    Symbols without a start price give no rows. The start-price table is small and
    joined by key; Spark broadcasts it when its measured size allows.
    """
    r = clean_returns(returns).join(start_prices.select("symbol", "start_price"), "symbol")
    r = r.withColumn("_g", F.lit(1.0) + F.col("ret"))
    p = running_product(r, "_g", order=order, bucket=bucket, bucket_rows=bucket_rows)
    return p.select("symbol", "ts", "seq", "ret", (F.col("start_price") * F.col("_prod")).alias("price"))


_STEP_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ret", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
    ]
)


def _step_compounder(scale: int):
    ctx = Context(prec=60)
    unit = Decimal(1).scaleb(-scale)

    def run(batches):
        current_symbol = None
        price = None
        for pdf in batches:
            out = []
            for sym, start, r in zip(pdf["symbol"], pdf["start_price"], pdf["ret"]):
                if sym != current_symbol:
                    current_symbol = sym
                    price = Decimal(repr(float(start))).quantize(unit, rounding=ROUND_HALF_UP)
                growth = ctx.add(Decimal(1), Decimal(repr(float(r))))
                price = ctx.multiply(price, growth).quantize(unit, rounding=ROUND_HALF_UP, context=ctx)
                out.append(float(price))
            yield pd.DataFrame(
                {"symbol": pdf["symbol"], "ts": pdf["ts"], "seq": pdf["seq"], "ret": pdf["ret"], "price": out}
            )

    return run


def compound_prices_stepwise(returns: DataFrame, start_prices: DataFrame, *, scale: int = 2) -> DataFrame:
    """Compound returns rounding to ``scale`` decimals at every step, as a tick generator does.

    ``p_k = round_half_up(p_(k-1) * (1 + ret_k))`` on exact decimals, each return
    taken as its shortest decimal form, so moves under half a cent vanish. The
    recurrence is sequential per symbol: rows are hash-partitioned by symbol and
    sorted inside each partition, then one pass per partition carries the price
    from row to row over Arrow batches, with memory bounded by one batch.
    """
    r = clean_returns(returns).join(start_prices.select("symbol", "start_price"), "symbol")
    r = r.select("symbol", "ts", "seq", "ret", "start_price")
    r = r.repartition("symbol").sortWithinPartitions("symbol", *RETURN_ORDER)
    return r.mapInPandas(_step_compounder(scale), _STEP_SCHEMA)
