"""Decode topic records into typed ticks, flag bad payloads, and keep each record once.

A payload is UTF-8 JSON. The fixed tick schema reads ``symbol`` (string), ``price``
(number, NaN allowed), ``volume`` (integer) and ``timestamp`` (string); other fields
are ignored and missing ones are null. A field of the wrong type is null and marks
the record corrupt, and so does a payload that is not a JSON object. A null payload
is all nulls but not corrupt. A tick is valid when it has a symbol, a parsed event
time and a price that is not NaN.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.timeutil import parse_local_time
from tickwright.schemas import CORRUPT_FIELD, QUOTE_PAYLOAD, RECORD_KEY, TICK_PAYLOAD_CHECKED

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def payload_text(value: str = "value") -> Column:
    return F.col(value).cast("string")


def _text_field(field: str) -> Column:
    """The text of a JSON string; null for every other type."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(F.col(field), "$", "string"))


def _not_text(field: str) -> Column:
    """True when a field is present and neither a JSON string nor null."""
    return F.coalesce(~F.schema_of_variant(field).isin("STRING", "VOID"), F.lit(False))


def parse_records(records: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded tick fields to every record.

    Adds ``arrival`` (the record timestamp), ``symbol``, ``price``, ``volume``,
    ``ts_text`` (the JSON timestamp text), ``ts``, ``corrupt`` and ``valid``; the
    record columns stay.
    """
    text = payload_text(value)
    # Spark's reader stops at the end of the first object. With no braces inside, nothing can follow that object.
    whole = F.when(text.rlike(r"^\s*\{[^{}]*\}\s*$"), F.lit(True)).otherwise(is_json_object(text))
    parsed = F.when(whole, F.from_json(text, TICK_PAYLOAD_CHECKED, _JSON_OPTIONS))
    # Exploding a one-element array parses each payload exactly once: filters on the
    # decoded fields cannot be pushed below the generator, where the optimizer would
    # otherwise inline the parse into every predicate.
    df = records.select("*", F.explode(F.array(parsed)).alias("_p"))
    if "timestamp" in records.columns:
        df = df.withColumn("arrival", F.col("timestamp"))
    # The reader takes the texts "NaN" and "Infinity" for numbers; only as texts can they be extracted again.
    special = F.isnan("_p.price") | (F.abs("_p.price") == float("inf"))
    text_price = F.when(special, F.get_json_object(text, "$.price").isNotNull()).otherwise(F.lit(False))
    df = df.withColumns(
        {
            "symbol": _text_field("_p.symbol"),
            "price": F.when(~text_price, F.col("_p.price")),
            "volume": F.col("_p.volume"),
            "ts_text": _text_field("_p.timestamp"),
        }
    )
    df = df.withColumns(
        {
            "ts": parse_local_time(F.col("ts_text")),
            "corrupt": F.when(F.col(value).isNull(), F.lit(False)).otherwise(
                F.col("_p").isNull()
                | F.col(f"_p.{CORRUPT_FIELD}").isNotNull()
                | text_price
                | _not_text("_p.symbol")
                | _not_text("_p.timestamp")
            ),
        }
    )
    df = df.withColumn(
        "valid",
        F.col("symbol").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("price").isNotNull()
        & ~F.isnan(F.col("price")),
    )
    return df.drop("_p")


def unique_records(records: DataFrame, key: Iterable[str] = RECORD_KEY) -> DataFrame:
    """Keep each record once.

    Rows equal in ``key`` are copies of one record and equal in every column, and
    every column here is derived from the record alone. Removing repeated rows is
    therefore exact, and grouping on whole rows keeps the aggregation hash-based,
    with map-side combining, where keeping the first of each key would need a sort.
    """
    missing = [k for k in key if k not in records.columns]
    if missing:
        raise ValueError(f"records lack key columns {missing}")
    return records.distinct()


def decode_ticks(records: DataFrame) -> DataFrame:
    """One row per record with its decoded fields, bad payloads kept and flagged."""
    df = parse_records(records)
    cols = ["partition", "offset", "arrival", "symbol", "price", "volume", "ts_text", "ts", "corrupt", "valid"]
    return unique_records(df.select(*cols)).withColumnRenamed("ts_text", "timestamp")


TICK_COLUMNS = ("partition", "offset", "arrival", "symbol", "ts", "price", "volume")


def valid_ticks(
    records: DataFrame, extra: Iterable[str] = (), *, columns: Iterable[str] = TICK_COLUMNS, unique: bool = True
) -> DataFrame:
    """The valid ticks, each record once: partition, offset, arrival, symbol, ts, price, volume.

    Decoding and the validity filter run before the copies are removed, so the
    shuffle that removes them carries only the typed columns, not the raw payloads.
    ``columns`` narrows that shuffle to what a job needs and ``extra`` adds columns
    of :func:`parse_records`, such as ``value``. ``unique=False`` keeps copies of a
    record, which is exact and saves the shuffle for results that copies cannot
    change, such as first, last, smallest and largest prices.
    """
    cols = list(dict.fromkeys([*columns, *extra]))
    ticks = parse_records(records).filter(F.col("valid")).select(*cols)
    return unique_records(ticks) if unique else ticks


def with_quote_fields(ticks: DataFrame, value: str = "value") -> DataFrame:
    """Add ``bid`` and ``ask`` from the payload when it carries them as numbers, else null."""
    q = F.from_json(payload_text(value), QUOTE_PAYLOAD)
    return ticks.withColumn("_q", q).withColumns({"bid": F.col("_q.bid"), "ask": F.col("_q.ask")}).drop("_q")


def is_json_object(text: Column) -> Column:
    """True when ``text`` is a well-formed JSON object and nothing else.

    The variant parser rejects the bare ``NaN`` and ``Infinity`` numbers that the
    tick decoder accepts, so those tokens are neutralised first. It also ignores what
    follows the first value, so the text is read as the first of exactly two array elements.
    """
    cleaned = F.regexp_replace(text, r"(:\s*)-?(NaN|Infinity)", "$10")
    pair = F.try_parse_json(F.concat(F.lit("["), cleaned, F.lit(",0]")))
    first, third = (F.try_variant_get(pair, place, "variant") for place in ("$[0]", "$[2]"))
    alone = (F.try_variant_get(pair, "$[1]", "int") == 0) & third.isNull()
    return F.coalesce(alone & F.schema_of_variant(first).startswith("OBJECT"), F.lit(False))


# Quarantine reasons, in the order they are tested.
REASONS = ("null_value", "not_object", "no_symbol", "bad_time", "bad_price")


def quarantine(records: DataFrame) -> DataFrame:
    """Every record that is not a valid tick, with the first reason that applies.

    Reasons, in order: ``null_value``, ``not_object``, ``no_symbol``, ``bad_time``
    (timestamp missing, null or unparsable) and ``bad_price`` (price null or NaN).
    """
    df = parse_records(records).filter(~F.col("valid"))
    df = df.select("partition", "offset", "arrival", "value", "symbol", "ts", "corrupt", payload_text().alias("text"))
    df = unique_records(df)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("corrupt") & ~is_json_object(F.col("text")), F.lit("not_object"))
        .when(F.col("symbol").isNull(), F.lit("no_symbol"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
        .otherwise(F.lit("bad_price"))
    )
    return df.select("partition", "offset", "arrival", reason.alias("reason"), F.col("text").alias("value"))
