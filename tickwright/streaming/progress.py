"""Collect streaming progress reports as a table shaped like a progress log.

A :class:`ProgressRecorder` is a ``StreamingQueryListener``: Spark calls it on the
driver after every micro-batch with the batch's progress report. The reports are
small metadata, one per batch, and become rows of (run_id, processor, polled_at,
progress), the input of :func:`tickwright.operators.progress.progress_table`.
Unlike polling ``lastProgress``, no batch is missed or read twice.
"""

from __future__ import annotations

import datetime as dt
import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from tickwright.schemas import TABLE_SCHEMAS


class ProgressRecorder(StreamingQueryListener):
    """Keeps the progress report of every micro-batch of every query, by query name."""

    def __init__(self):
        self._lock = threading.Lock()
        self.reports: list[tuple[str, dt.datetime, str]] = []

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        with self._lock:
            self.reports.append((p.name or str(p.id), dt.datetime.now(dt.timezone.utc), p.json))

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def wait_for(self, queries, timeout: float = 60.0) -> None:
        """Wait until the reports of every batch the finished ``queries`` ran have arrived.

        Listener events are delivered asynchronously, so the last reports of a query
        can arrive after the query has stopped.
        """
        deadline = time.monotonic() + timeout
        wanted = {q.name or str(q.id): len(q.recentProgress) for q in queries}
        while time.monotonic() < deadline:
            with self._lock:
                have = {}
                for name, _, _ in self.reports:
                    have[name] = have.get(name, 0) + 1
            if all(have.get(n, 0) >= k for n, k in wanted.items()):
                return
            time.sleep(0.1)
        raise TimeoutError(f"progress reports still missing for {wanted}")

    def as_log(self, spark: SparkSession, run_id: int) -> DataFrame:
        """The recorded reports as progress-log rows of one backtest run."""
        with self._lock:
            rows = [(run_id, name, at, text) for name, at, text in self.reports]
        return spark.createDataFrame(rows, TABLE_SCHEMAS["progress_log"])


def record_progress(spark: SparkSession) -> ProgressRecorder:
    """Register and return a recorder for all queries of the session."""
    recorder = ProgressRecorder()
    spark.streams.addListener(recorder)
    return recorder
