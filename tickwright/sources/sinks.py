"""Sinks: publish messages to Kafka or a text folder, and write tables atomically.

A message is a row with a string ``value`` and optionally a string ``key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_messages(
    messages: DataFrame,
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery | None:
    """Publish ``key``/``value`` messages to a Kafka topic or as JSON lines in a folder.

    On a stream this starts and returns a query with its own ``checkpoint``; on a
    table it writes once. The folder form stores one JSON object per line holding
    ``key``, ``value`` and any other columns, and its stream sink is exactly once across restarts; the
    Kafka sink is at least once.
    """
    if (path is None) == (topic is None):
        raise ValueError("give either path or topic")
    # A topic gives each message its own position; a folder can keep where it came from.
    cols = [c for c in ("key", "value") if c in messages.columns]
    out = messages.select(*cols) if topic else messages
    if messages.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming sink needs its own checkpoint folder")
        w = out.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
        if query_name:
            w = w.queryName(query_name)
        w = w.trigger(**(trigger or {"processingTime": "1 second"}))
        if topic:
            return (
                w.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).start()
            )
        return w.format("json").start(path)
    if topic:
        out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
    else:
        out.write.mode("append").json(path)
    return None


def path_exists(spark, path: str) -> bool:
    """True when ``path`` exists, on any file system Spark's Hadoop configuration reaches."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet; by default refuse to touch an existing table.

    Spark's commit protocol publishes the files only when the job succeeds, so a
    failed write leaves no partial table behind.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _versions(spark, root: str) -> list[int]:
    """Numbers of all version folders under ``root``, finished or not, in order."""
    if not path_exists(spark, root):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    names = [f.getPath().getName() for f in found]
    return sorted(int(n[1:]) for n in names if n[:1] == "v" and n[1:].isdigit())


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its folder.

    Earlier versions stay as they are, so ``df`` may be derived from the latest one. Readers
    see the new version only once it is complete. One writer at a time.
    """
    path = f"{root}/v{max(_versions(df.sparkSession, root), default=0) + 1}"
    write_table(df, path)
    return path


def read_latest(spark, root: str) -> DataFrame:
    """The latest complete version of the table at ``root``."""
    for n in reversed(_versions(spark, root)):
        if path_exists(spark, f"{root}/v{n}/_SUCCESS"):
            return spark.read.parquet(f"{root}/v{n}")
    raise FileNotFoundError(f"no complete version under {root}")


def read_versions(spark, root: str) -> DataFrame:
    """All complete versions of the table at ``root``, told apart by ``version``: 0, 1, 2, ... from the oldest."""
    complete = [n for n in _versions(spark, root) if path_exists(spark, f"{root}/v{n}/_SUCCESS")]
    rows = spark.read.parquet(*[f"{root}/v{n}" for n in complete])
    folder = F.regexp_extract("_metadata.file_path", r"/v(\d+)/[^/]+$", 1).cast("int")
    return rows.select((F.array_position(F.lit(complete), folder) - 1).cast("int").alias("version"), "*")


def write_partitions(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` into the table at ``path``, replacing the values of ``by`` that it holds and leaving all others as they are."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def append_new(df: DataFrame, path: str, key: tuple[str, ...], partition_by: tuple[str, ...] = ()) -> None:
    """Append the rows of ``df`` whose ``key`` is not in the table at ``path`` yet.

    Rerunning a load on the same input, or resuming one that stopped, therefore adds
    no row twice and never rewrites or removes what is there. The anti join reads
    only the key columns of the existing table.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        existing = spark.read.schema(df.select(*key).schema).parquet(path)
        df = df.join(existing, list(key), "left_anti")
    write_table(df, path, partition_by, mode="append")
