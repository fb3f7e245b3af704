from __future__ import annotations

import json

import pytest
from conftest import records_df


def _msg(ts):
    return json.dumps({"symbol": "A", "price": 1.0, "timestamp": ts}).encode() if ts else b'{"symbol": "A"}'


def test_first_unique_rows_skip_copies(spark):
    from tickwright.operators.topk import take_first_unique

    rows = [(0, i, float(i // 3), b"x") for i in range(20)]
    # Copies of the first records, in other partitions of the input.
    copies = [rows[0]] * 5 + [rows[1]] * 3
    df = records_df(spark, rows + copies).repartition(4).select("partition", "offset", "timestamp")
    got = [r.offset for r in take_first_unique(df, 4, ["timestamp", "partition", "offset"]).collect()]
    assert got == [0, 1, 2, 3]
    assert take_first_unique(df, 50, ["timestamp", "partition", "offset"]).count() == 20
    assert take_first_unique(df, 0, ["timestamp"]).count() == 20
