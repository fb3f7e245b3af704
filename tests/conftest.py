from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tickwright.session import build_session

BASE = dt.datetime(2025, 2, 27, tzinfo=dt.timezone.utc)


def data_root(scale: str) -> str:
    """Folder of one test data set, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.streaming.stateStore.stateSchemaCheck": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


def at(seconds: float) -> dt.datetime:
    """A UTC time ``seconds`` after 2025-02-27T00:00:00."""
    return BASE + dt.timedelta(seconds=seconds)


def iso(seconds: float) -> str:
    """Wire form of ``at(seconds)``: ISO local time with microseconds and no zone."""
    return at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%f")


def tick_json(symbol, price, seconds, volume=100, **extra) -> bytes:
    return json.dumps({"symbol": symbol, "price": price, "volume": volume, "timestamp": iso(seconds), **extra}).encode()


RECORD_DDL = (
    "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"
)


def records_df(spark, rows):
    """Topic records from (partition, offset, arrival seconds, value bytes or None) tuples."""
    data = [("tick_stream", p, o, at(a), 0, None, v) for p, o, a, v in rows]
    return spark.createDataFrame(data, RECORD_DDL)


def tick_records(spark, ticks, arrival_lag=0.0):
    """Records for (symbol, price, event seconds) ticks, one partition, offsets in list order."""
    rows = [(0, i, s + arrival_lag, tick_json(sym, p, s)) for i, (sym, p, s) in enumerate(ticks)]
    return records_df(spark, rows)
