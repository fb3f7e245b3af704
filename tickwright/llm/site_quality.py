"""A quality classifier that knows the sites its documents come from.

A classifier, fitted to labelled documents, gives each document evidence of being junk and of
being toxic. It weighs what the words say, whatever the length of the text, against the text's
shape: symbols, repeats, marks and the like. The evidence of all documents is then added up by host and by section
of a host. A section's rate is shrunk towards its host's and that towards the corpus's, so a
site with few documents takes over what is known more broadly. A document's verdict combines
its own evidence with the odds of its section.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.quality import measure
from tickwright.llm.text import WordHashes, as_bytes
from tickwright.session import checkpoint_root

FEATURES = 1 << 18
FLAWS = ("junk", "toxic")
#: How many numbers sum up the words of a text for one flaw, how many measures describe its shape, and in how many steps.
_SUMS, _SHAPES, _STEPS = 4, 9, 11
_MARKS = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum())
_CAPITALS = bytes(range(65, 91))


class _Features(dict):
    """Word -> feature number, without case and surrounding punctuation."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.strip(_MARKS).lower()) % FEATURES
        return value

    def of(self, text: bytes) -> np.ndarray:
        found = set(map(self.__getitem__, set(text.split())))
        return np.fromiter(found, np.int64, len(found))


def text_shape(text: bytes, hashes: WordHashes) -> list[int]:
    """How much of a text is symbols, capitals, marks, repeats and long words, and its length, each in steps."""
    n, chars, symbols, same_lines, repeated = measure(text, hashes)
    words, chars, lines = max(n, 1), max(chars, 1), text.count(b"\n") + 1
    capitals, marks = (len(text) - len(text.translate(None, x)) for x in (_CAPITALS, _MARKS))
    distinct = len(set(text.split()))
    shares = (symbols / chars, capitals / chars, marks / chars, text.count(b"!") / words, repeated / words, same_lines / lines, distinct / words, chars / words / 20)
    return [*(min(int(10 * s), _STEPS - 1) for s in shares), min(n.bit_length(), _STEPS - 1)]


@dataclass
class WordEvidence:
    """How many labelled documents hold each feature: all of them, and those with each flaw; the last column counts the documents."""

    sums: np.ndarray
    least_docs: int = 10
    prior_docs: float = 5.0

    def ratios(self, found: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
        """For each flaw and feature, the log ratio of its rate in flawed and other documents; rare features count as neutral.

        ``own`` has what a labelled document itself added to the counts, which is then left out.
        """
        counts, total = self.sums[:, found], self.sums[:, FEATURES]
        if own is not None:
            counts, total = counts - own[:, None], total - own
        docs, flawed, bad = counts[0], counts[1:], total[1:, None]
        good, prior = total[0] - bad, self.prior_docs * docs / max(total[0], 1)
        ratio = np.log((flawed + prior + 1e-9) / (bad + self.prior_docs)) - np.log((docs - flawed + prior + 1e-9) / (good + self.prior_docs))
        return np.where((docs >= self.least_docs) & (np.abs(ratio) > 1.0) & (bad > 0) & (good > 0), ratio, 0.0)

    def summed(self, found: np.ndarray, own: np.ndarray | None = None) -> list[float]:
        """For each flaw the mean, bounded sum, largest and bounded positive sum of the ratios, so that length alone decides nothing."""
        out = []
        for r in self.ratios(found, own):
            out += [r.sum() / max(len(r), 1), np.clip(r.sum(), -20, 20) / 5, r.max(initial=0.0), min(r[r > 0].sum(), 20) / 5]
        return out


def count_features(labelled: DataFrame) -> WordEvidence:
    """Evidence from ``text`` and a boolean column for each flaw, added up in each task first; at most one row per feature reaches the driver."""
    names = ["docs", *FLAWS]

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, sums = _Features(), np.zeros((len(names), FEATURES + 1))
        for batch in batches:
            for t, flags in zip(as_bytes(batch.column("text")), _flags(batch), strict=True):
                sums[:, features.of(t)] += flags[:, None]
                sums[:, FEATURES] += flags
        at = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(s[at]) for s in sums)], names=["feature", *names])

    rows = labelled.select("text", *FLAWS).mapInArrow(counted, "feature long, docs double, junk double, toxic double")
    table = rows.groupBy("feature").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    sums = np.zeros((len(names), FEATURES + 1))
    sums[:, table.column("feature").to_numpy()] = [table.column(n).to_numpy() for n in names]
    return WordEvidence(sums)


def _flags(batch: pa.RecordBatch) -> np.ndarray:
    """A row for each document: one, and whether it has each flaw."""
    return np.array([np.ones(len(batch)), *(batch.column(f).to_numpy(zero_copy_only=False) for f in FLAWS)], float).T


def fit_logistic(inputs: np.ndarray, flawed: np.ndarray, penalty: float = 1.0, most_steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with a squared penalty on all but the last, by Newton steps that are halved until they gain."""
    ridge = np.full(inputs.shape[1], penalty)
    ridge[-1] = 1e-6

    def loss(w: np.ndarray) -> float:
        odds = inputs @ w
        return float((np.logaddexp(0, odds) - flawed * odds).sum() + (ridge * w * w).sum() / 2)

    weights = np.zeros(inputs.shape[1])
    for _ in range(most_steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        step = np.linalg.solve((inputs.T * (p * (1 - p))) @ inputs + np.diag(ridge), inputs.T @ (flawed - p) - ridge * weights)
        now = loss(weights)
        while loss(weights + step) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_weights(labelled: DataFrame, words: WordEvidence) -> np.ndarray:
    """For each flaw, how much the sums over words and each step of each shape measure count, and a constant.

    Each labelled document is judged by the words of the others, as an unlabelled one would be.
    One short row per labelled document reaches the driver. A flaw with no example of either kind has no weights.
    """

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, hashes = _Features(), WordHashes()
        for batch in batches:
            rows = [[*flags[1:], *words.summed(features.of(t), flags), *text_shape(t, hashes)] for t, flags in zip(as_bytes(batch.column("text")), _flags(batch), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], names=["row"])

    rows = labelled.select("text", *FLAWS).mapInArrow(described, "row array<double>").toArrow().column("row").to_pylist()
    weights = np.zeros((len(FLAWS), len(FLAWS) * _SUMS + _SHAPES * _STEPS + 1))
    if rows:
        table = np.array(rows)
        sums, shape = np.split(table[:, len(FLAWS) :], [len(FLAWS) * _SUMS], axis=1)
        steps = np.eye(_STEPS)[shape.astype(int)].reshape(len(table), -1)
        inputs = np.concatenate([sums, steps, np.ones((len(table), 1))], axis=1)
        for k in range(len(FLAWS)):
            if 0 < table[:, k].sum() < len(table):
                weights[k] = fit_logistic(inputs, table[:, k])
    return weights


def evidence(text: Column, words: WordEvidence, weights: np.ndarray, overall: np.ndarray) -> Column:
    """A struct with each flaw's log odds given the whole text, less those ``overall``, from -20 to 20; zero for a flaw without weights."""
    of_sums, of_steps, constant = np.split(weights, [len(FLAWS) * _SUMS, weights.shape[1] - 1], axis=1)
    base = np.where(weights.any(axis=1), constant[:, 0] - overall, 0.0)
    first = np.arange(_SHAPES) * _STEPS

    @F.arrow_udf(", ".join(f"{f} double" for f in FLAWS))
    def weighed(texts: pa.Array) -> pa.Array:
        features, hashes = _Features(), WordHashes()
        rows = [np.clip(base + of_sums @ words.summed(features.of(t)) + of_steps[:, first + text_shape(t, hashes)].sum(axis=1), -20, 20) for t in as_bytes(texts)]
        return pa.StructArray.from_arrays([pa.array(c) for c in np.array(rows).reshape(-1, len(FLAWS)).T.copy()], names=list(FLAWS))

    return weighed(text)


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def classify_documents(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", section: str = "lang",
    most_labelled: int = 20_000, prior_docs: float = 50.0,
) -> DataFrame:
    """For each document its chance of being ``junk`` and ``toxic``, given its text and site, and ``kept`` (both under one half).

    ``labels`` has ``quality`` (0 is junk) and ``toxic`` by document id; at most ``most_labelled`` of them,
    chosen by a hash of the id, train the text classifier. Site rates use every document. A null
    host or section is one of its own; a null text is judged as an empty one. Without labels every
    chance is near zero and all documents stay.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.where(F.col("quality").isNotNull() & F.col("toxic").isNotNull()).select(F.col(doc_id).alias("__doc"), (F.col("quality") == 0).alias("junk"), (F.col("toxic") == 1).alias("toxic"))
    sample = known.orderBy(F.xxhash64("__doc"), "__doc").limit(most_labelled).checkpoint()
    count, *flawed = sample.agg(F.count("*"), *(F.sum(F.col(f).cast("double")) for f in FLAWS)).first()
    overall = {f: ((n or 0) + 0.5) / (count + 1 if count else 1e6) for f, n in zip(FLAWS, flawed, strict=True)}
    odds = {f: float(np.log(p / (1 - p))) for f, p in overall.items()}
    labelled = docs.select(F.col(doc_id).alias("__doc"), F.col(text).alias("text")).join(F.broadcast(sample), "__doc").checkpoint()
    words = count_features(labelled)
    found = evidence(F.col(text), words, fit_weights(labelled, words), np.array(list(odds.values())))
    scored = docs.select(doc_id, F.coalesce(F.col(host).cast("string"), F.lit("")).alias("__host"), F.coalesce(F.col(section).cast("string"), F.lit("")).alias("__section"), found.alias("__e"))
    scored = scored.select(doc_id, "__host", "__section", *(F.col(f"__e.{f}").alias(f"__{f}") for f in FLAWS)).checkpoint()
    own = {f: _chance(F.col(f"__{f}") + odds[f]) for f in FLAWS}
    sections = scored.groupBy("__host", "__section").agg(F.count("*").alias("n"), *(F.sum(own[f]).alias(f"s_{f}") for f in FLAWS))
    hosts = sections.groupBy("__host").agg(F.sum("n").alias("host_n"), *(F.sum(f"s_{f}").alias(f"h_{f}") for f in FLAWS))
    rates = sections.join(hosts, "__host")
    for f in FLAWS:
        host_rate = (F.col(f"h_{f}") + prior_docs * overall[f]) / (F.col("host_n") + prior_docs)
        rates = rates.withColumn(f"rate_{f}", (F.col(f"s_{f}") + prior_docs * host_rate) / (F.col("n") + prior_docs))
    judged = scored.join(rates.select("__host", "__section", *(f"rate_{f}" for f in FLAWS)), ["__host", "__section"])
    chances = {f: _chance(F.col(f"__{f}") + F.log(F.col(f"rate_{f}") / (1 - F.col(f"rate_{f}")))) for f in FLAWS}
    return judged.select(doc_id, *(c.alias(f) for f, c in chances.items()), *(f"rate_{f}" for f in FLAWS), ((chances["junk"] < 0.5) & (chances["toxic"] < 0.5)).alias("kept"))
