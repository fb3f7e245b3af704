"""Encode rows as JSON messages for a topic or a text sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# UTC times to the microsecond without a zone, as in the feed, e.g. 2026-03-04T09:30:00.123456
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

JSON_WRITE_OPTIONS = {"timestampFormat": MESSAGE_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "false"}


def to_message_json(*cols: Column | str) -> Column:
    """One JSON object of ``cols`` in order, nulls written as null and times to the microsecond."""
    return F.to_json(F.struct(*cols), JSON_WRITE_OPTIONS)


def encode_messages(
    rows: DataFrame,
    fields: Sequence[Column | str] | None = None,
    key: str | None = "symbol",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows as messages: ``key`` (a column name, or no key) and ``value`` (JSON of ``fields``).

    ``fields`` defaults to the tick fields symbol, price, volume and timestamp (from
    ``ts``). ``keep`` names input columns to carry along, such as the record position.
    """
    if fields is None:
        fields = ["symbol", "price", "volume", F.col("ts").alias("timestamp")]
    cols = [*keep]
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    cols.append(to_message_json(*fields).alias("value"))
    return rows.select(*cols)


def encode_all(rows: DataFrame, key: str | None = None) -> DataFrame:
    """Every column of ``rows`` packed into one JSON ``value``, as a result sink publishes it."""
    return encode_messages(rows, fields=[F.col(c) for c in rows.columns], key=key)
