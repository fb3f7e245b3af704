"""The corpus operations as jobs: each takes a session and a data folder, covers its whole table and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import bpe, decontaminate, language_model, merkle, middle, near_copies, parsing, quality, secrets, site_quality, suffix_arrays, urls, warc
from tickwright.llm.text import ascii_lower
from tickwright.session import fresh_path
from tickwright.sources.tables import read_table

#: Hosts and paths with a fixed verdict; the longest that fits a URL wins.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text", *columns)


def byte_pair_codec(folder: str | None = None) -> bpe.BytePairCodec:
    """The codec of the byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.BytePairCodec(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of each document's token ids and of the text decoded from them."""
    codec = byte_pair_codec()
    ids = _documents(spark, root).select("doc_id", bpe.encode_text(F.col("text"), codec).alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode_tokens(F.col("ids"), codec).cast("binary"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document, and whether rules and its host's record let it stay."""
    judged = quality.judge_documents(_documents(spark, root, "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many words, and from which items."""
    docs = _documents(spark, root)
    found = decontaminate.find_contamination(docs, read_table(spark, root, "benchmark"))
    counted = docs.select("doc_id", F.size(decontaminate.normal_words(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets, by kind, start and end in code points."""
    docs = _documents(spark, root)
    found = secrets.find_secrets(docs, secrets.train_character_models(docs))
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    counts = {f"n_{kind}": count(kind) for kind, *_ in secrets.KNOWN_FORMS}
    return found.withColumns(counts).select(
        "doc_id", *counts, F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which site rule."""
    rules = [urls.UrlRule.for_site(verdict, name) for verdict, name in SITE_RULES]
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return urls.filter_urls(pages, [*rules, *urls.UNWANTED]).select("page_id", "host", "path", "rule", "verdict")


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Which class of near copies each document belongs to, named by its smallest document id."""
    return near_copies.near_copy_classes(_documents(spark, root))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is text of 200 bytes or more that also stands elsewhere, and a digest of the rest."""
    kept = suffix_arrays.drop_repeated_strings(_documents(spark, root))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document are in passages of 35 words or more that also stand elsewhere, and a digest of the rest."""
    kept = parsing.drop_repeated_passages(_documents(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document; a fifth of them, chosen by id, takes no part in training."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = language_model.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each document's chance of being junk or toxic, given its text and where it comes from, and whether it stays."""
    return site_quality.classify_documents(_documents(spark, root, "source", "lang"), read_table(spark, root, "labels"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each page as it stands in WARC archives made of the table: size and digest of its payload, and the page that stores it."""
    folder = fresh_path(spark, "archives")
    warc.archive_pages(read_table(spark, root, "pages"), folder)

    def page(uri: str) -> Column:
        return F.regexp_extract(uri, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")

    records = warc.read_warc(spark, folder)
    stored = F.col("record_type") == "response"
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.when(~stored, page("refers_to")).alias("refers_to"),
    )


def middle_filling_texts(spark: SparkSession, root: str) -> DataFrame:
    """How each document is cut and reordered for learning to fill gaps, with digests of the new and of the restored text."""
    made = middle.fill_in_middle(_documents(spark, root))
    restored = middle.restore_text(F.col("output"), F.col("form"))
    digests = [F.sha2(t.cast("binary"), 256).alias(name) for t, name in ((F.col("output"), "output_sha256"), (restored, "restored_sha256"))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def hashed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of each document in a hash tree over the table, and whether it still matches the root.

    A fifth of the documents, chosen by id, are checked after their capital letters A-Z became small ones.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, merkle.hash_fields(*fields, ascii_lower(F.col("text"))))
    tree = merkle.hash_tree(docs, merkle.hash_fields(*fields, F.col("text")), keep={"altered": altered})
    checked = tree.withColumn("folded_root", merkle.fold_path(F.col("path"), F.coalesce("altered", "hash")))
    return checked.select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", merkle.path_hash(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
