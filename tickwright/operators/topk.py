"""Top-k per group that stays parallel on hot groups, and the first n rows of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int, *, salt: int = 64, rank: str = "_rank"
) -> DataFrame:
    """The first ``k`` rows of every group of ``keys`` in ``order``, numbered 1..k in ``rank``.

    ``order`` must be a total order within a group. Each group is first split into
    ``salt`` pieces by a hash of the row, the first ``k`` of every piece are kept,
    and only those at most ``salt * k`` rows per group meet in the final ranking, so
    no task ever holds a whole hot group.
    """
    ocols = [F.col(c) if isinstance(c, str) else c for c in order]
    pieces = F.pmod(F.xxhash64(*df.columns), F.lit(salt))
    pre = df.withColumn("_salt", pieces)
    pre = pre.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*ocols)))
    pre = pre.filter(F.col("_r") <= k).drop("_salt", "_r")
    ranked = pre.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*ocols)))
    return ranked.filter(F.col(rank) <= k)


def take_first(df: DataFrame, n: int | None, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order``; ``None`` or 0 means all rows.

    Planned as a per-partition top-n followed by a merge of those, never a full sort.
    A stream cannot be sorted: there it passes on the first ``n`` rows to arrive, in
    append mode, with no promise about which of a micro-batch's rows those are.
    """
    if not n:
        return df
    if df.isStreaming:
        return df.limit(n)
    return df.orderBy(*order).limit(n)


def take_first_unique(df: DataFrame, n: int | None, order: Sequence[str]) -> DataFrame:
    """The first ``n`` distinct rows in ``order``, where repeated rows are copies of one.

    Copies share their place in ``order``, so the first k rows hold the first
    distinct rows plus their copies. k starts at ``n`` and grows by the copies found
    among the first k, each step a per-partition top-k with no shuffle; the rows
    examined are bounded by ``n`` plus the copies among them. ``None`` or 0 means all
    rows, de-duplicated with a shuffle.
    """
    if not n:
        return df.distinct()
    k = n
    while True:
        head = df.orderBy(*order).limit(k)
        seen = head.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*df.columns)).alias("unique")).first()
        if seen["unique"] >= n or seen["rows"] < k:
            break
        k += n - seen["unique"]
    return df.orderBy(*order).limit(k).distinct().orderBy(*order).limit(n)
