"""Per-symbol state carried across micro-batches: the streaming moving average and keyed strategies.

Each symbol is a group with its own state, which never expires and survives restarts through the checkpoint. Within a
micro-batch a symbol's ticks are put in (ts, partition, offset) order first; batches are taken as they come. A task
holds one symbol's ticks of one micro-batch, so bound the batches of a live stream (``maxOffsetsPerTrigger``).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupStateTimeout

from tickwright.functions.money import to_cents
from tickwright.operators.decode import parse_records
from tickwright.operators.sequences import last_values
from tickwright.operators.strategies import KeyedFn, records_of
from tickwright.schemas import TICK_ORDER

TICK_COLUMNS = ("partition", "offset", "symbol", "ts", "price", "volume")


def stream_ticks(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid ticks of a record stream; with ``dedupe``, copies of a record are dropped.

    De-duplication keeps every (partition, offset) seen in state. A Kafka topic
    never repeats a (partition, offset), so live topics can switch it off.
    """
    ticks = parse_records(records).filter(F.col("valid")).select(*TICK_COLUMNS)
    return ticks.dropDuplicates(["partition", "offset"]) if dedupe else ticks


def _half_up(s: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.sign(s) * ((2 * np.abs(s) + n) // (2 * n))


#: A tick of one symbol as packed for its state: time in microseconds, place in the topic, and price.
_TICK = np.dtype([("at", "<i8"), ("partition", "<i4"), ("offset", "<i8"), ("price", "<f8")])


def pack_ticks(ticks: DataFrame, rows_at_once: int = 1_000_000) -> DataFrame:
    """``symbol`` and its ``ticks`` as bytes, one row per symbol and up to ``rows_at_once`` ticks of a task.

    Spark hands rows to a Python state processor one at a time, so packing makes its cost that of the symbols, not of the ticks.
    """

    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        symbols = table["symbol"].combine_chunks().dictionary_encode()
        code = symbols.indices.to_numpy()
        order = np.argsort(code, kind="stable")
        rows = np.empty(len(table), _TICK)
        for name in _TICK.names:
            rows[name] = table[name].to_numpy()[order]
        ends = np.cumsum(np.bincount(code))
        bodies = [part.tobytes() for part in np.split(rows, ends[:-1])]
        for at in range(0, len(bodies), 1000):
            yield pa.RecordBatch.from_arrays([symbols.dictionary[at : at + 1000], pa.array(bodies[at : at + 1000], pa.binary())], names=["symbol", "ticks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= rows_at_once:
                yield from packed(held)
                held, size = [], 0
        if size:
            yield from packed(held)

    # Times go through Python as numbers, which no session time zone can shift.
    return ticks.select("symbol", F.unix_micros("ts").alias("at"), "partition", "offset", "price").mapInArrow(run, "symbol string, ticks binary")


class MovingAverage(StatefulProcessor):
    """Averages a symbol's last ``size`` prices and keeps ``size - 1`` of them, in whole cents, in list state."""

    schema = "partition int, offset long, symbol string, at long, price double, sma double, from_history int"

    def __init__(self, size: int, scale: int = 2):
        self.size, self.unit = size, 10**scale

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.prices = handle.getListState("prices", "cents long")
        self.counts = handle.getValueState("counts", "history long, live long")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        cents = initialState["cents"].iloc[0].tolist()
        self.prices.put([(c,) for c in cents])
        self.counts.update((len(cents), 0))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        ticks = np.concatenate([np.frombuffer(body, _TICK) for batch in rows for body in batch["ticks"]])
        ticks = ticks[np.lexsort([ticks[c] for c in ("offset", "partition", "at")])]
        history, live = self.counts.get() if self.counts.exists() else (0, 0)
        held = np.array([c for (c,) in self.prices.get()] if self.prices.exists() else [], np.int64)
        prices = np.concatenate([held, np.round(ticks["price"] * self.unit).astype(np.int64)])
        until = np.concatenate([[0], np.cumsum(prices)])
        here = np.arange(len(held), len(prices)) + 1
        start = np.maximum(here - self.size, 0)
        sma = _half_up(until[here] - until[start], here - start) / self.unit
        from_history = np.clip(self.size - (live + 1 + np.arange(len(ticks))), 0, history)
        if self.size > 1:
            self.prices.put([(c,) for c in prices[1 - self.size :].tolist()])
        self.counts.update((history, live + len(ticks)))
        for a in range(0, len(ticks), 100_000):
            some = slice(a, a + 100_000)
            place = {c: ticks[c][some] for c in ("partition", "offset")}
            yield pd.DataFrame({**place, "symbol": key[0], "at": ticks["at"][some], "price": ticks["price"][some], "sma": sma[some], "from_history": from_history[some]})

    def close(self) -> None:
        pass


def recent_prices(ticks: DataFrame, count: int) -> DataFrame:
    """The last ``count`` prices of each symbol in cents, oldest first: what a stream needs to go on from ``ticks``."""
    last = last_values(ticks.withColumn("cents", to_cents(F.col("price"))), "cents", count)
    ordered = F.array_sort(F.collect_list(F.struct("_ci", "cents")))
    return last.groupBy("symbol").agg(F.transform(ordered, lambda p: p["cents"]).alias("cents"))


def moving_average_stream(ticks: DataFrame, size: int = 30, history: DataFrame | None = None) -> DataFrame:
    """Streaming moving average of each symbol's last ``size`` ticks, one row per tick.

    Equals :func:`tickwright.operators.sequences.rolling_average` when each symbol's ticks arrive in order across
    micro-batches. ``history`` holds stored ticks that come before the stream: its prices count from the first tick on, and
    ``from_history`` tells how many of them are in an average. It is read once, when the query first starts. Needs the
    RocksDB state store (:func:`tickwright.streaming.runner.rocksdb_state`). Changing ``size`` needs a new checkpoint.
    """
    before = None if history is None or size == 1 else recent_prices(history, size - 1).groupBy("symbol")
    out = pack_ticks(ticks).groupBy("symbol").transformWithStateInPandas(MovingAverage(size), MovingAverage.schema, "Append", "None", initialState=before)
    return out.select("partition", "offset", "symbol", F.timestamp_micros("at").alias("ts"), "price", "sma", "from_history")


def keyed_strategy_update(fn: KeyedFn, out_names: list[str]):
    def update(group_key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(list(TICK_ORDER), kind="stable")
        current = json.loads(state.get[0]) if state.exists else None
        out = []
        for rec in records_of(pdf):
            current, res = fn(current, rec)
            if res:
                out.append({k: res.get(k) for k in out_names})
        state.update((json.dumps(current),))
        if out:
            yield pd.DataFrame(out, columns=out_names)

    return update


def keyed_strategy_stream(ticks: DataFrame, fn: KeyedFn, schema: str, *, key: str = "symbol") -> DataFrame:
    """Run a keyed strategy ``fn(state, tick) -> (state, output)`` on a stream.

    The state must be JSON-serialisable; it is stored per key in the state store.
    """
    names = [f.strip().split(" ")[0] for f in schema.split(",")]
    return ticks.groupBy(key).applyInPandasWithState(
        keyed_strategy_update(fn, names), schema, "state string", "append", GroupStateTimeout.NoTimeout
    )
