"""Topic sources: live Kafka topics and archived topic tables, as tables or streams.

Both give the Kafka source's record columns (topic, partition, offset, timestamp,
timestampType, key, value), so every operator downstream works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.schemas import RECORD_SCHEMA


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic.

    Needs the ``spark-sql-kafka-0-10`` package of the running Spark version on the
    classpath. ``max_per_trigger`` bounds the records of one micro-batch.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def _split(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """The folder to stream from, and the file in it when ``path`` is one; works for any store Spark can read."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(where) and store.getFileStatus(where).isFile():
        return where.getParent().toString(), where.getName()
    return path, None


def read_records(spark: SparkSession, path: str, spread: int | None = None) -> DataFrame:
    """Read an archived topic (Parquet with the record columns) as a table.

    ``spread`` deals the records over that many tasks before any decoding, for an
    archive stored in fewer row groups than the cluster has cores.
    """
    records = spark.read.schema(RECORD_SCHEMA).parquet(path)
    return records.repartition(spread) if spread else records


def read_records_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, spread: int | None = None
) -> DataFrame:
    """Read an archived topic as a stream.

    ``path`` is a folder of Parquet files, or one Parquet file; a single file is read
    through its folder with a file-name filter, since a stream source needs a folder.
    ``spread`` deals each micro-batch's records over that many tasks before any
    decoding, for archives stored in a few large row groups (a Kafka source gets
    the same from its ``minPartitions`` option, without a shuffle).
    """
    folder, name = _split(spark, path)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    return stream.repartition(spread) if spread else stream
