"""Starting, finishing and reading back streaming queries.

A job on a stream returns a streaming DataFrame. To get a table out of it, run it
to the end of the available input (``availableNow``) into a sink folder with its
own checkpoint, then read the sink. Restarting with the same checkpoint continues
after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwright.session import fresh_path


@dataclass(frozen=True)
class StreamTarget:
    """Where one streaming query writes: its output folder and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamTarget:
        base = fresh_path(spark, name)
        return cls(f"{base}/output", f"{base}/checkpoint")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, on disk and in the checkpoint; others of the session aren't touched."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        err = query.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
    return query


def trigger_options(available_now: bool, interval: str = "1 second") -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval}


def run_to_folder(
    stream: DataFrame,
    target: StreamTarget,
    *,
    fmt: str = "parquet",
    name: str | None = None,
    available_now: bool = True,
    interval: str = "1 second",
    partition_by: tuple[str, ...] = (),
    wait: bool = True,
) -> StreamingQuery:
    """Append a stream to a file sink, exactly once; wait for it when ``available_now``."""
    w = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", target.checkpoint)
    if name:
        w = w.queryName(name)
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = w.trigger(**trigger_options(available_now, interval)).start(target.output)
    return _finish(q, wait and available_now)


def run_for_each_batch(
    stream: DataFrame,
    target: StreamTarget,
    handler: Callable[[DataFrame, int], None],
    *,
    name: str | None = None,
    available_now: bool = True,
    interval: str = "1 second",
    wait: bool = True,
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch, with its own checkpoint."""
    w = stream.writeStream.option("checkpointLocation", target.checkpoint).foreachBatch(handler)
    if name:
        w = w.queryName(name)
    q = w.trigger(**trigger_options(available_now, interval)).start()
    return _finish(q, wait and available_now)
