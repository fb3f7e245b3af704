"""Session settings the library expects, and where it keeps checkpoints and stream output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tickwright", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stream output.

    Read from the context's checkpoint directory or ``spark.checkpoint.dir``. When
    neither is set and Spark runs in local mode, a fresh folder is made for the
    session; on a cluster an unset directory is an error, because a machine-local
    folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streaming jobs")
    path = tempfile.mkdtemp(prefix="tickwright-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint_partitioned(rows: DataFrame, parts: int, key: str) -> DataFrame:
    """Store ``rows`` dealt over ``parts`` partitions by ``key``, so that later grouping by ``key`` need not shuffle them again.

    Spark forgets how a stored result is partitioned if it could change the plan while it ran, so that is off meanwhile.
    """
    conf = rows.sparkSession.conf
    before = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return rows.repartition(parts, key).sortWithinPartitions(key).checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", before)
