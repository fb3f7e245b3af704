"""Keys a stream has seen, and its running totals, kept in Spark's state store.

Seen keys are the state of a plain ``dropDuplicates``, so looking one up costs no call from Python. Which record stands for a
key is settled before that: each task reduces its records to the first one per key, and the tasks' answers meet by key. That
also keeps a common key, such as a missing timestamp, from piling up in one task. Running totals are added up by task
before they reach their state. State never expires and survives restarts through the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickwright.functions.ratios import ratio_or_zero
from tickwright.operators.decode import parse_records

DEFAULT_PARTS = 256
_KEYED = "key string, arrival long, partition int, offset long, value binary"

SIGHTING = "ts_text string, partition int, offset long, value binary"
_SUMS = (
    "messages long, unique_messages long, first_arrival long, first_partition int, first_offset long, first_key string, "
    "last_arrival long, last_partition int, last_offset long, last_key string, last_value binary, since long"
)
TOTALS = f"part long, {_SUMS}"
_NAMES = [c.split()[0] for c in _SUMS.split(", ")]
_TYPES = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in _SUMS.split(", ")]


def _in_order(rows: pa.Table) -> pa.Table:
    """The rows in arrival order."""
    return rows.take(np.lexsort([rows[c].to_numpy() for c in ("offset", "partition", "arrival")]))


def _first_per_key(rows: pa.Table) -> pa.Table:
    rows = _in_order(rows)
    # Codes are given in order of appearance, so a code above all earlier ones is a key's first.
    code = rows["key"].combine_chunks().dictionary_encode().indices.to_numpy()
    return rows.filter(pa.array(np.diff(np.maximum.accumulate(code), prepend=-1) > 0))


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first record of each key in each batch."""
    for batch in batches:
        if batch.num_rows:
            yield from _first_per_key(pa.Table.from_batches([batch])).to_batches()


def _settle(batches: Iterator[pa.RecordBatch], most_held: int = 500_000) -> Iterator[pa.RecordBatch]:
    """The first record of each key in a task that holds all records of its keys."""
    held, new = [], 0
    for batch in batches:
        held.append(batch)
        new += batch.num_rows
        if new > most_held:
            held, new = _first_per_key(pa.Table.from_batches(held)).to_batches(), 0
    if held:
        yield from _first_per_key(pa.Table.from_batches(held)).to_batches(max_chunksize=10_000)


def _keyed(records: DataFrame) -> DataFrame:
    """Records with their key: the timestamp text after ``=``, or ``-`` without one."""
    key = F.coalesce(F.concat(F.lit("="), F.col("ts_text")), F.lit("-"))
    return parse_records(records).select(key.alias("key"), F.unix_micros("arrival").alias("arrival"), "partition", "offset", "value")


def first_sightings(records: DataFrame, parts: int = DEFAULT_PARTS) -> DataFrame:
    """The first record of every message timestamp text of a record stream, each passed on once.

    Within a micro-batch the first in arrival order counts; a key of an earlier batch never passes again, whenever its
    records arrived. A micro-batch is dealt over ``parts`` tasks by key.
    """
    firsts = _keyed(records).mapInArrow(_reduce, _KEYED).repartition(parts, "key").mapInArrow(_settle, _KEYED)
    text = F.when(F.col("key") != "-", F.substring("key", 2, 2**31 - 1))
    return firsts.dropDuplicates(["key"]).select(text.alias("ts_text"), "partition", "offset", "value")


def _text(key: str) -> str | None:
    return None if key == "-" else key[1:]


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's distinct keys as rows of their own, and one row with the sums of the batch.

    That row is named after its last record, which no other batch holds, so it passes the removal of seen keys.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = _in_order(pa.Table.from_batches([batch]))
        keys = pc.unique(rows["key"])
        named = rows.filter(pc.greater(pc.binary_length(rows["key"]), 1)).slice(0, 1).to_pylist()
        first = [(r["arrival"], r["partition"], r["offset"], r["key"][1:]) for r in named] or [(0, 0, 0, None)]
        last = rows.slice(len(rows) - 1).to_pylist()[0]
        place = last["arrival"], last["partition"], last["offset"]
        sums = (len(rows), 0, *first[0], *place, _text(last["key"]), last["value"], rows["arrival"][0].as_py())
        columns = [pa.concat_arrays([keys, pa.array([f"#{place[1]}:{place[2]}"])])]
        columns += [pa.concat_arrays([pa.nulls(len(keys), t), pa.array([v], t)]) for v, t in zip(sums, _TYPES, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["key", *_NAMES])


def _combined(rows: Iterable[tuple]) -> tuple:
    """One row of sums for several, zeros and nulls where none has messages; ``first_key`` is null where no record has a timestamp."""
    rows = [tuple(r) for r in rows]
    full = [r for r in rows if r[0]]
    first = min((r[2:6] for r in full if r[5] is not None), key=lambda f: f[:3], default=(0, 0, 0, None))
    last = max((r[6:11] for r in full), key=lambda x: x[:3], default=(0, 0, 0, None, None))
    return sum(r[0] for r in rows), sum(r[1] for r in rows), *first, *last, min((r[11] for r in full), default=0)


def _add_up(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """One row of sums per task, for one of ``parts`` parts, in which each new key counts as one unique message."""
    unique, sums = 0, []
    for batch in batches:
        found = batch.filter(pc.is_valid(batch.column("messages")))
        unique += batch.num_rows - found.num_rows
        sums += [tuple(r[n] for n in _NAMES) for r in found.to_pylist()]
    if unique or sums:
        total = _combined([*sums, (0, unique, *[None] * 10)])
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId() % parts]), *(pa.array([v], t) for v, t in zip(total, _TYPES, strict=True))], names=["part", *_NAMES])


class RunningTotals(StatefulProcessor):
    """Counts records and keys, and remembers the first and last record; gives one row of totals per part and micro-batch."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState("totals", _SUMS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before = [self.totals.get()] if self.totals.exists() else []
        now = _combined([*before, *(r for batch in rows for r in zip(*(batch[n].tolist() for n in _NAMES), strict=True))])
        self.totals.update(now)
        yield pd.DataFrame([(key[0], *now)], columns=["part", *_NAMES])

    def close(self) -> None:
        pass


def running_totals(records: DataFrame, parts: int = 8) -> DataFrame:
    """Running totals of a record stream, a row for each part and micro-batch; :func:`monitor_totals` adds the latest up.

    Copies of a record count once, whichever batch they come in. Needs the RocksDB state store
    (:func:`tickwright.streaming.runner.rocksdb_state`).
    """
    unique = records.dropDuplicates(["partition", "offset"])
    new = _keyed(unique).mapInArrow(_summarize, f"key string, {_SUMS}").dropDuplicates(["key"])
    return new.mapInArrow(partial(_add_up, parts=parts), TOTALS).groupBy("part").transformWithStateInPandas(RunningTotals(), TOTALS, "Append", "None")


def monitor_totals(totals: DataFrame) -> DataFrame:
    """Messages, unique and duplicate ones, first and latest timestamp, latest value and rate, as of the last batch."""
    latest = totals.groupBy("part").agg(F.max_by(F.struct(*totals.columns), F.struct("messages", "unique_messages")).alias("t")).select("t.*")
    first, last = (F.struct(*[f"{end}_{c}" for c in ("arrival", "partition", "offset")]) for end in ("first", "last"))
    # A part may hold new keys only, and no record yet.
    last, since = (F.when(F.col("messages") > 0, c) for c in (last, F.col("since")))
    both = latest.agg(
        F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
        F.coalesce(F.sum("unique_messages"), F.lit(0)).alias("unique_messages"),
        F.min_by("first_key", F.when(F.col("first_key").isNotNull(), first)).alias("first_timestamp"),
        F.max_by("last_key", last).alias("latest_timestamp"),
        F.max_by("last_value", last).cast("string").alias("latest_value"),
        ((F.max(F.when(F.col("messages") > 0, F.col("last_arrival"))) - F.min(since)) / 1_000_000).alias("seconds"),
    )
    return both.select(
        "messages",
        "unique_messages",
        (F.col("messages") - F.col("unique_messages")).alias("duplicates"),
        "first_timestamp",
        "latest_timestamp",
        "latest_value",
        ratio_or_zero(F.col("messages"), F.col("seconds")).alias("rate"),
    )
