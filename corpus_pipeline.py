"""From raw documents to training tokens, in five stages that each work on what the one before has kept.

``run`` writes every stage as a Parquet table in the shared folder of the session and reads it
back for the next, so a lost executor costs no more than the stage in hand. Documents without text
don't pass the first stage. Other columns of the table stay as they are, whatever their names, up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import bpe, decontaminate, jobs, near_copies, quality, secrets
from tickwright.session import fresh_path
from tickwright.sources.tables import read_table


_READ = ("doc_id", "text", "source")


def _set_aside(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and all others in one struct, so that none clashes with what a stage adds."""
    return docs.select(*_READ, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in _READ]).alias("__rest"))


def _restored(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return changed.select(*[F.col(c) if c in _READ else F.col("__rest").getField(c).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, whose limits depend on the record of the host."""
    return _restored(quality.judge_documents(_set_aside(docs)).where("kept"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    first = near_copies.near_copy_classes(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = decontaminate.find_contamination(docs, read_table(spark, root, "benchmark")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace passwords, keys and other secrets by their kind, and bring the length of the text up to date."""
    rows = _set_aside(docs)
    masked = _restored(secrets.mask_secrets(secrets.find_secrets(rows, secrets.train_character_models(docs))), docs)
    return masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    ids = docs.select("doc_id", "source", "lang", bpe.encode_text(F.col("text"), jobs.byte_pair_codec()).alias("token_ids"))
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_documents),
    ("secrets", mask_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order, applied to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
