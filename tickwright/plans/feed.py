"""Jobs over the raw tick topic: decoding, quarantine, ingestion, encoding and feed audits.

Each job takes a session and the folder holding ``tick_feed.parquet`` (and, where
named, ``price_book.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.timeutil import utc_day
from tickwright.operators import audit, decode
from tickwright.operators.encode import encode_all, encode_messages
from tickwright.operators.repair import repair_records
from tickwright.operators.topk import take_first_unique
from tickwright.operators.windows import detect_momentum
from tickwright.schemas import ARRIVAL_ORDER, RECORD_KEY
from tickwright.session import fresh_path
from tickwright.sources import tables
from tickwright.sources.sinks import append_new, write_messages, write_partitions, write_table


def records(spark: SparkSession, root: str) -> DataFrame:
    """Topic records with their decoded fields and message key (``ts_text``)."""
    return audit.keyed_records(tables.tick_feed(spark, root))


def ticks(spark: SparkSession, root: str, extra=(), *, columns=decode.TICK_COLUMNS, unique: bool = True) -> DataFrame:
    """Valid ticks of the topic, each record once unless ``unique`` is False."""
    return decode.valid_ticks(tables.tick_feed(spark, root), extra, columns=columns, unique=unique)


# Columns of jobs that need only event order and price.
PRICE_COLUMNS = ("partition", "offset", "symbol", "ts", "price")


def decode_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every record decoded into typed tick fields, with ``corrupt`` and ``valid`` flags."""
    return decode.decode_ticks(tables.tick_feed(spark, root))


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record that is not a valid tick, with the reason, as UTF-8 text, as the quarantine table holds them."""
    bad = decode.quarantine(tables.tick_feed(spark, root))
    path = fresh_path(spark, "quarantine")
    write_quarantine(bad, path)
    return spark.read.schema(bad.schema).parquet(path).select(*bad.columns)


def tick_history(recs: DataFrame, with_digest: bool = False) -> DataFrame:
    """Typed tick history: valid ticks, a payload sent more than once kept at its first arrival.

    Ticks that share symbol and time but differ in payload are all kept. The copies
    are grouped by payload digest with a partial aggregation; ``with_digest`` adds it
    as ``payload_digest``.
    """
    parsed = decode.with_quote_fields(decode.parse_records(recs).filter(F.col("valid")))
    o = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    row = F.struct("symbol", "ts", "price", "volume", "bid", "ask", *RECORD_KEY, "arrival")
    first = parsed.groupBy(audit.payload_digest().alias("_d")).agg(F.min_by(row, o).alias("_r"))
    return first.select("_r.*", *([F.col("_d").alias("payload_digest")] if with_digest else []))


HISTORY_SCHEMA = "symbol string, ts timestamp, price double, volume int, bid double, ask double, partition int, offset long, arrival timestamp"


def ingest_tick_history(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated, typed tick history table of the topic, written by event date beside a quarantine."""
    folder = fresh_path(spark, "tick_history")
    write_tick_history(tables.tick_feed(spark, root), f"{folder}/ticks", f"{folder}/quarantine")
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{folder}/ticks").drop("day")


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Add the bad records that the quarantine at ``path`` lacks, by reason."""
    append_new(bad, path, RECORD_KEY, partition_by=("reason",))


def write_tick_history(recs: DataFrame, tick_path: str, quarantine_path: str) -> None:
    """Load the topic into a tick table partitioned by event date, and its bad records into a quarantine.

    Ticks are appended only if the table lacks their payload, bad records only if it lacks
    their (partition, offset). A rerun on the same input, a restart after a stop, or a
    message sent again in a later load therefore adds no duplicates.
    """
    history = tick_history(recs, with_digest=True).withColumn("day", utc_day(F.col("ts")))
    append_new(history, tick_path, ("payload_digest",), partition_by=("day",))
    write_quarantine(decode.quarantine(recs), quarantine_path)


_TICK_TABLE = f"{HISTORY_SCHEMA}, payload_digest binary, day date"
_REPAIRS = f"{HISTORY_SCHEMA}, payload_digest binary, repaired array<string>"


def repair_history(recs: DataFrame, book: DataFrame, tick_path: str, repairs_path: str) -> None:
    """Put the repaired ticks of ``recs`` into the tick table in place of their faulty versions, and log them at ``repairs_path``.

    Only dates that lack a repaired tick as it is in the log are written again, so a rerun changes nothing. The quarantine
    stays as it was loaded; :func:`open_quarantine` leaves out what the log holds.
    """
    spark = recs.sparkSession
    found = decode.with_quote_fields(repair_records(recs, book)).withColumn("payload_digest", audit.payload_digest())
    columns = [c.split()[0] for c in _REPAIRS.split(", ")]
    append_new(decode.unique_records(found.select(*columns)), repairs_path, RECORD_KEY)

    # As in the first load, a message sent more than once is kept at its first arrival.
    ticks = [c.split()[0] for c in _TICK_TABLE.split(", ")]
    row = F.struct(*[c for c in ticks if c not in ("payload_digest", "day")])
    fixed = spark.read.schema(_REPAIRS).parquet(repairs_path).groupBy("payload_digest").agg(F.min_by(row, F.struct(*ARRIVAL_ORDER)).alias("_r"))
    fixed = fixed.select("payload_digest", "_r.*").withColumn("day", utc_day(F.col("ts")))
    stored = spark.read.schema(_TICK_TABLE).parquet(tick_path)
    # Spark cannot overwrite files that it is reading, so the new dates are written aside first.
    aside = fresh_path(spark, "repaired_days")
    # Few ticks are repaired: finding their stored versions first spares the whole history a shuffle, and the dates are needed twice.
    versions = stored.join(fixed.select("payload_digest"), "payload_digest", "left_semi")
    same = [fixed[c].eqNullSafe(versions[c]) for c in ("symbol", "price", "volume")]
    days = fixed.join(versions, [fixed["payload_digest"] == versions["payload_digest"], fixed["day"] == versions["day"], *same], "left_anti")
    days = days.select("day").distinct().checkpoint()
    kept = stored.join(days, "day", "left_semi").join(fixed, "payload_digest", "left_anti")
    write_table(kept.select(*ticks).unionByName(fixed.join(days, "day", "left_semi").select(*ticks)), aside)
    write_partitions(spark.read.schema(_TICK_TABLE).parquet(aside), tick_path, "day")


def open_quarantine(quarantined: DataFrame, repairs: DataFrame) -> DataFrame:
    """The quarantined records that no repair has made valid, with their reasons."""
    return quarantined.join(repairs, list(RECORD_KEY), "left_anti")


def quarantine_repair(spark: SparkSession, root: str) -> DataFrame:
    """Records whose price, volume or symbol could be repaired, as they now stand in the tick history, and what was repaired."""
    folder = fresh_path(spark, "tick_history")
    recs = tables.tick_feed(spark, root)
    write_tick_history(recs, f"{folder}/ticks", f"{folder}/quarantine")
    repair_history(recs, tables.price_book(spark, root), f"{folder}/ticks", f"{folder}/repairs")
    return spark.read.schema(_REPAIRS).parquet(f"{folder}/repairs").select(*RECORD_KEY, "symbol", "ts", "price", "volume", "repaired")


def encode_tick_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid ticks published as JSON messages keyed by symbol, nulls kept and times to the microsecond."""
    path = fresh_path(spark, "messages")
    write_messages(encode_messages(ticks(spark, root), keep=RECORD_KEY), path=path)
    return spark.read.schema("partition int, offset long, key string, value string").json(path)


def message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages, unique messages and duplicates, keyed by the message timestamp text."""
    recs = records(spark, root).select("partition", "offset", "ts_text")
    return audit.audit_counts(recs).select("messages", "unique_messages", "duplicates")


def feed_span(spark: SparkSession, root: str) -> DataFrame:
    """First non-empty and latest message timestamp, latest payload, first and last arrival."""
    return audit.audit_span(records(spark, root))


def message_rate(spark: SparkSession, root: str) -> DataFrame:
    """Records per second of arrival time, 0 when no time passed."""
    arrivals = tables.tick_feed(spark, root).select("partition", "offset", F.col("timestamp").alias("arrival"))
    return audit.message_rate(arrivals)


def duplicate_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each record flagged as the first sighting of its timestamp text or a later duplicate."""
    return audit.flag_duplicates(records(spark, root)).select(
        "partition", "offset", "ts_text", "duplicate"
    )


def first_messages(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The first ``n`` records in arrival order, as a monitor with a message limit shows them."""
    recs = tables.tick_feed(spark, root).select(*RECORD_KEY, F.col("timestamp").alias("arrival"), "value")
    return take_first_unique(recs, n, ARRIVAL_ORDER).select(
        "partition", "offset", F.col("arrival").alias("timestamp"), "value"
    )


def _span_aggs():
    return (
        [F.min("offset").alias("_o0"), F.max("offset").alias("_o1"), F.min("arrival").alias("_a0"), F.max("arrival").alias("_a1")],
        [F.min("_o0").alias("min_offset"), F.max("_o1").alias("max_offset"), F.min("_a0").alias("first_arrival"), F.max("_a1").alias("last_arrival")],
    )


def feed_audit_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: counts by timestamp text, offset range, arrival span and rate."""
    recs = records(spark, root).select("partition", "offset", "arrival", "ts_text")
    extra, rollup = _span_aggs()
    out = audit.audit_counts(recs, by=("partition",), extra=extra, rollup=rollup)
    return out.select(
        "partition", "messages", "unique_messages", "duplicates", "min_offset", "max_offset",
        "first_arrival", "last_arrival",
        audit.audit_rate(F.col("messages"), F.col("first_arrival"), F.col("last_arrival")).alias("rate"),
    )


def feed_audit_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol as written (null symbols as one group): counts by (symbol, timestamp text), span and rate."""
    recs = records(spark, root).select("partition", "offset", "arrival", "symbol", "ts_text")
    extra = [F.min("arrival").alias("_a0"), F.max("arrival").alias("_a1")]
    rollup = [F.min("_a0").alias("first_arrival"), F.max("_a1").alias("last_arrival")]
    out = audit.audit_counts(recs, keys=("ts_text",), by=("symbol",), extra=extra, rollup=rollup)
    return out.select(
        "symbol", "messages", "unique_messages", "duplicates", "first_arrival", "last_arrival",
        audit.audit_rate(F.col("messages"), F.col("first_arrival"), F.col("last_arrival")).alias("rate"),
    )


def resent_messages(spark: SparkSession, root: str) -> DataFrame:
    """Payloads sent more than once: first record, copies, symbol, timestamp text and spread."""
    return audit.resent_messages(records(spark, root))


def approx_unique_messages(spark: SparkSession, root: str) -> DataFrame:
    """Exact records and estimated distinct timestamp texts per symbol."""
    return audit.approx_unique(records(spark, root))


def daily_tick_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Ticks per symbol and UTC date, first and last time, and distinct payloads."""
    return audit.daily_coverage(ticks(spark, root, extra=("value",), columns=("partition", "offset", "symbol", "ts")))


def event_topic_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the momentum-event messages, keyed by (symbol, start) since events carry no timestamp."""
    events = detect_momentum(ticks(spark, root, columns=PRICE_COLUMNS, unique=False), "30 seconds", 0.02)
    msgs = encode_all(events)
    fields = "symbol string, start timestamp"
    parsed = msgs.select(F.from_json("value", fields, {"timeZone": "UTC"}).alias("m")).select("m.*")
    return parsed.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.struct("symbol", "start")).alias("unique_messages"),
        F.min("start").alias("first_start"),
        F.max("start").alias("latest_start"),
    ).select(
        "messages",
        "unique_messages",
        (F.col("messages") - F.col("unique_messages")).alias("duplicates"),
        "first_start",
        "latest_start",
    )
