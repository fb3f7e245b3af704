"""Schemas of topic records, tick payloads and progress reports, and the orderings used everywhere."""

from __future__ import annotations

from pyspark.sql import types as T

# A topic record as a Kafka source (or an archive of one) delivers it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

CORRUPT_FIELD = "_corrupt_record"

# The fixed JSON schema of a tick; other fields of the message are ignored.
TICK_PAYLOAD = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Text fields are read as variants, which keep the JSON type: Spark would turn a number or an object into text.
TICK_PAYLOAD_CHECKED = T.StructType(
    [T.StructField(f.name, T.VariantType()) if f.dataType == T.StringType() else f for f in TICK_PAYLOAD.fields]
    + [T.StructField(CORRUPT_FIELD, T.StringType())]
)

# Optional quote fields some producers add.
QUOTE_PAYLOAD = T.StructType([T.StructField("bid", T.DoubleType()), T.StructField("ask", T.DoubleType())])

# The parts of a streaming progress report that the metrics read.
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("runId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("batchId", T.LongType()),
        T.StructField("numInputRows", T.LongType()),
        T.StructField("inputRowsPerSecond", T.DoubleType()),
        T.StructField("processedRowsPerSecond", T.DoubleType()),
        T.StructField("durationMs", T.MapType(T.StringType(), T.LongType())),
        T.StructField(
            "eventTime",
            T.StructType(
                [
                    T.StructField("avg", T.StringType()),
                    T.StructField("max", T.StringType()),
                    T.StructField("min", T.StringType()),
                    T.StructField("watermark", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "stateOperators",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("operatorName", T.StringType()),
                        T.StructField("numRowsTotal", T.LongType()),
                        T.StructField("numRowsUpdated", T.LongType()),
                        T.StructField("memoryUsedBytes", T.LongType()),
                        T.StructField("numRowsDroppedByWatermark", T.LongType()),
                    ]
                )
            ),
        ),
    ]
)

# Record identity: a topic record is one (partition, offset); equal pairs are copies.
RECORD_KEY = ("partition", "offset")
# Arrival order of records: broker time, then partition and offset.
ARRIVAL_ORDER = ("arrival", "partition", "offset")
# Event order of ticks within a symbol: event time, then partition and offset.
TICK_ORDER = ("ts", "partition", "offset")
# Event order of stored returns within a symbol.
RETURN_ORDER = ("ts", "seq")

# Stored tables of a tick data set. Times are stored without a zone and are read
# as UTC instants: an explicit TIMESTAMP read schema keeps the stored microseconds.
TABLE_SCHEMAS = {
    "tick_feed": RECORD_SCHEMA,
    "price_book": "symbol string, start_price double, updated_at timestamp",
    "tick_returns": "symbol string, ts timestamp, seq long, ret double",
    "backtest_runs": "run_id long, processor string, start_time timestamp, end_time timestamp, produced long",
    "batch_metrics": "run_id long, processor string, batch_id long, messages long, seconds double, polled_at timestamp",
    "progress_log": "run_id long, processor string, polled_at timestamp, progress string",
}
