"""User-defined strategies on ticks: per record, keyed with state, and several side by side.

A record strategy is a Python function of one tick (a dict, missing values as
``None``) returning a dict, or ``None`` / ``{}`` to drop the tick; a dropped tick
still counts as processed. A
keyed strategy also receives and returns its per-key state. When the logic fits
column expressions, pass a DataFrame transform to :func:`run_strategies` instead:
it stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.schemas import TICK_ORDER
from tickwright.sources.sinks import write_table

RecordFn = Callable[[dict], dict | None]
KeyedFn = Callable[[object, dict], tuple[object, dict | None]]


def _frame(rows: list[dict], schema: T.StructType) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=schema.names)


def records_of(pdf: pd.DataFrame) -> Iterator[dict]:
    """The rows of an Arrow batch as dicts, with missing values as None.

    Pandas holds a missing integer as NaN; a strategy sees None instead.
    """
    clean = pdf.astype(object).where(pdf.notna(), None)
    cols = list(clean.columns)
    for values in zip(*[clean[c] for c in cols]):
        yield dict(zip(cols, values))


def apply_strategy(ticks: DataFrame, fn: RecordFn, schema: T.StructType | str) -> DataFrame:
    """Run ``fn`` on every tick, batch or stream, over Arrow batches; keep what it returns."""
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            kept = [r for r in (fn(rec) for rec in records_of(pdf)) if r]
            if kept:
                yield _frame([{k: r.get(k) for k in out_schema.names} for r in kept], out_schema)

    return ticks.mapInPandas(run, out_schema)


def apply_keyed_strategy(
    ticks: DataFrame,
    fn: KeyedFn,
    schema: T.StructType | str,
    *,
    key: str = "symbol",
    order: Sequence[str] = TICK_ORDER,
) -> DataFrame:
    """Run a stateful ``fn(state, tick) -> (state, output)`` over each key's ticks in ``order``.

    State starts as ``None`` for every key. Rows are hash-partitioned by key and
    sorted within partitions, then one pass per partition carries the state from
    tick to tick, so memory holds one Arrow batch and one state, never a whole key.
    For streams see :func:`tickwright.streaming.state.keyed_strategy_stream`.
    """
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), None
        for pdf in batches:
            kept = []
            for rec in records_of(pdf):
                if rec[key] != current:
                    current, state = rec[key], None
                state, res = fn(state, rec)
                if res:
                    kept.append({k: res.get(k) for k in out_schema.names})
            if kept:
                yield _frame(kept, out_schema)

    return ticks.repartition(key).sortWithinPartitions(key, *order).mapInPandas(run, out_schema)


def counter_strategy(state, tick: dict):
    """Example keyed strategy: number each tick by its position in its symbol's sequence."""
    n = (state or 0) + 1
    return n, {**tick, "n": n}


def run_strategies(ticks: DataFrame, strategies: Mapping[str, Callable[[DataFrame], DataFrame]]) -> dict[str, DataFrame]:
    """Apply several named strategies to the same ticks; each result is independent of the others."""
    return {name: transform(ticks) for name, transform in strategies.items()}


def write_strategies(results: Mapping[str, DataFrame], root: str) -> None:
    """Write each strategy's result as its own new table, ``<root>/<name>``.

    A strategy that fails does not keep the others from being written; the failures are
    raised together at the end.
    """
    errors = []
    for name, result in results.items():
        try:
            write_table(result, f"{root}/{name}")
        except Exception as e:  # user code may raise anything
            errors.append(f"{name}: {e}")
    if errors:
        raise RuntimeError("; ".join(errors))


def strategy_counts(ticks: DataFrame, results: Mapping[str, DataFrame]) -> DataFrame:
    """One row per strategy: ticks it saw and rows it produced."""
    zero = F.lit(0).cast("long")
    parts = []
    for name, r in results.items():
        parts.append(ticks.agg(F.count(F.lit(1)).alias("i")).select(F.lit(name).alias("strategy"), "i", zero.alias("o")))
        parts.append(r.agg(F.count(F.lit(1)).alias("o")).select(F.lit(name).alias("strategy"), zero.alias("i"), "o"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("strategy").agg(
        F.sum("i").cast("long").alias("input_rows"), F.sum("o").cast("long").alias("output_rows")
    )
