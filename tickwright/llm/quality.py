"""Quality rules with host-level evidence.

Every document is measured and held against fixed rules. The failures are then counted by
host, and each host's failure rate is shrunk towards the rate of all hosts by a beta prior
fitted to the hosts themselves, so that a host with few documents is not judged on chance.
A document's own measures decide together with that rate: the limits are tighter on hosts
known for bad pages and wider on good ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.text import WordHashes, as_bytes, covered, in_pieces, run_hashes
from tickwright.session import fresh_path

SYMBOLS = b"#*$%&|<>"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_CONTINUATION = bytes(range(0x80, 0xC0))


def measure(text: bytes, hashes: WordHashes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in 5-word windows that occur again."""
    words = text.split()
    solid = text.translate(None, _SPACES)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    repeated = 0
    if len(words) > 5:
        _, which, times = np.unique(run_hashes(hashes.of(words), 5), return_inverse=True, return_counts=True)
        if len(times) < len(which):
            repeated = int(covered(np.flatnonzero(times[which] > 1), 5, len(words)).sum())
    return (
        len(words),
        len(solid.translate(None, _CONTINUATION)),
        len(solid) - len(solid.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def text_measures(text: Column) -> Column:
    """A struct of the measures of each whole text; a null text measures zero throughout."""

    @F.arrow_udf(", ".join(f"{m} long" for m in _MEASURES))
    def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in in_pieces(batches):
            rows = np.array([measure(t, hashes) for t in as_bytes(texts)], np.int64).reshape(-1, len(_MEASURES))
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=list(_MEASURES))

    return measures(text)


def host_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """One row per host: its documents, failures, shrunken failure rate, and ``host_odds``, that rate's odds over those of all documents.

    The prior's mean is the failure rate of all documents; its strength follows from how far
    host rates scatter beyond chance (method of moments). Without such scatter, or with one
    host, the prior outweighs every host. A null host counts as a host of its own.
    """
    # As a stored table the hosts have a known size: Spark sends few to every task and shuffles the documents only if there are many.
    path = fresh_path(judged.sparkSession, "hosts")
    judged.groupBy(host).agg(F.count("*").alias("host_docs"), F.sum(F.col(failed).cast("long")).alias("host_failed")).write.parquet(path)
    hosts = judged.sparkSession.read.parquet(path)
    rate = F.col("host_failed") / F.col("host_docs")
    n, failures, squares, k = hosts.agg(
        F.sum("host_docs"), F.sum("host_failed"), F.sum(F.col("host_docs") * rate * rate), F.count("*")
    ).first()
    mean = failures / n if n else 0.0
    spread = mean * (1 - mean)
    # Between-host variance: the scatter of host rates less what sampling alone would give.
    between = max((squares / n - mean * mean) - spread * k / n, 0.0) if n else 0.0
    strength = min(spread / between - 1, 1e6) if between > 0 else 1e6
    strength = max(strength, 1.0)
    shrunk = (F.col("host_failed") + F.lit(mean * strength)) / (F.col("host_docs") + F.lit(strength))
    odds = shrunk / (1 - shrunk) * ((1 - mean) / mean) if spread else F.lit(1.0)
    return hosts.withColumn("host_rate", shrunk).withColumn("host_odds", odds)


def judge_documents(
    docs: DataFrame, text: str = "text", host: str = "source", min_words: int = 10, repeat_percent: int = 20, host_weight: float = 0.05
) -> DataFrame:
    """Add the measures, ``base_failed``, the host's rate and ``kept`` to each document.

    A document fails outright with fewer than ``min_words`` words or more than
    ``repeat_percent`` % of them in repeated windows. On an average host it also goes when over
    30 % of its word characters are symbols, over half of its lines repeat, or words average
    over 25 characters. Failures of either sort make up the host's rate, and its odds to the
    power of ``host_weight`` tighten these three limits on worse hosts and widen them on better
    ones: by a tenth or so where half of the documents fail, never so far that plain prose goes.
    Null texts fail. Columns of the same names are replaced; repeated rows are judged alike.
    """
    m = {c: F.col(f"__measures.{c}") for c in _MEASURES}
    n = F.col("n_words")
    judged = (
        # Filters on the measures cannot be moved below the generator, where Spark would measure every text once more for them.
        docs.withColumn("__measures", F.explode(F.array(text_measures(F.col(text)))))
        .withColumns(m)
        .drop("__measures")
        .withColumn("base_failed", (n < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * n))
        .withColumn("__host", F.coalesce(F.col(host).cast("string"), F.lit("")))
    )
    strain = F.greatest(
        F.col("n_symbols") / (0.3 * F.greatest("word_chars", F.lit(1))),
        F.col("word_chars") / (25 * F.greatest(n, F.lit(1))),
        F.col("n_dup_lines") / (0.5 * F.size(F.split(F.coalesce(F.col(text), F.lit("")), "\n"))),
    )
    judged = judged.withColumn("__strain", strain)  # before the join, so that it need not carry texts
    failed = judged.withColumn("__failed", F.col("base_failed") | (F.col("__strain") > 1))
    hosts = host_rates(failed, "__host", "__failed").select("__host", "host_rate", "host_odds")
    return (
        judged.drop("host_rate", "host_odds")
        .join(hosts, "__host", "left")
        .withColumn("kept", ~F.col("base_failed") & (F.col("__strain") * F.pow("host_odds", F.lit(host_weight)) <= 1))
        .drop("__host", "__strain", "host_odds")
    )
