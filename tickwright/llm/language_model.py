"""Scores of texts under a Katz back-off bigram model, trained on the same table.

Every word of the corpus has its own counts, alone and after each word before it. Bigram counts are discounted by
Good-Turing estimates, and what that frees goes to words not seen after a history, through weights that make every
history's probabilities sum to one. All words that training lacks count as one more word.

Bigrams are counted where they are scored. Each task packs the bigrams of a chunk of documents by history,
the packed rows are dealt out and kept as a partitioned table, and every part of it answers each packed row with one
row of sums, which are added up by chunk. So no row per bigram, and none per document and part, is ever shuffled.
Every task holds the counts of the most frequent words. Those of the others are joined to the parts that need them.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.text import WordHashes, as_bytes
from tickwright.session import checkpoint_partitioned, checkpoint_root

#: Stands for the end of a text, which no word can equal; it is also what comes before the first word.
END = b"\n"
RARE = 0
_DISCOUNTED = 5


def _tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def _names(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    """A negative number for each word, from its hash, so that it differs from all numbers of frequent words."""
    return (hashes.of(words) | np.uint64(1 << 63)).view(np.int64)


def count_words(texts: DataFrame, most_held: int = 500_000) -> DataFrame:
    """``word`` (its name as a number) and ``times`` for all tokens of texts with ``train``; each task adds up before it sends."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(times: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(_names(list(times), WordHashes())), pa.array(list(times.values()), pa.int64())], names=["word", "times"])

        times: Counter = Counter()
        for batch in batches:
            for text in as_bytes(batch.column("text")):
                times.update(_tokens(text))
                if len(times) > most_held:
                    yield out(times)
                    times = Counter()
        yield out(times)

    return texts.where("train").select("text").mapInArrow(counted, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


@dataclass
class Frequent:
    """The most frequent words by name, numbered from 1, with their counts; number 0 stands for any other word."""

    names: np.ndarray
    times: np.ndarray
    total: int  # tokens of all words in training
    kinds: int

    @classmethod
    def of_words(cls, words: DataFrame, size: int) -> Frequent:
        total, kinds = (x or 0 for x in words.agg(F.sum("times"), F.count("*")).first())
        top = words.orderBy(F.desc("times"), "word").limit(size).toArrow()
        names, times = top.column("word").to_numpy(), top.column("times").to_numpy()
        order = np.argsort(names)
        return cls(names[order], np.concatenate([[0], times[order]]), total, kinds)

    def numbers(self, names: np.ndarray) -> np.ndarray:
        """The numbers of frequent words; others keep their names."""
        if not len(self.names):
            return names
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return np.where(self.names[at] == names, at + 1, names)

    def probabilities(self, times: np.ndarray) -> np.ndarray:
        """Probabilities of words with these counts, whatever comes before."""
        return (times + 0.5) / (self.total + 0.5 * (self.kinds + 1))


class _NumberOf(dict):
    """Word -> number or name, remembered up to a limit."""

    def __init__(self, frequent: Frequent, limit: int = 400_000):
        super().__init__()
        self.frequent, self.limit, self.hashes = frequent, limit, WordHashes()

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        new = [w for w in set(words) if w not in self]
        self.update(zip(new, self.frequent.numbers(_names(new, self.hashes)).tolist(), strict=True))
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _byte_planes(columns: np.ndarray) -> bytes:
    """Four columns of 32-bit numbers, the bytes of equal weight side by side: so they compress to much less."""
    return np.ascontiguousarray(columns).view(np.uint8).reshape(4, -1, 4).transpose(0, 2, 1).tobytes()


def _from_byte_planes(body: bytes, size: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(body, np.uint8, 16 * size).reshape(4, 4, size).transpose(0, 2, 1)).view("<u4").reshape(4, size)


_DOCS = "docs array<struct<doc:long,n_tokens:long,known:long,base:double>>"


def _packed_bigrams(texts: DataFrame, frequent: Frequent, parts: int, words_at_once: int = 1_000_000) -> DataFrame:
    """Bigrams of all texts, one row per batch and part; a frequent history is spread over several parts by the word after it.

    One row of a batch lists its documents, with the sums of their frequent words.
    """
    size = len(frequent.times)
    shares = 1 + frequent.times * parts // max(frequent.total, 1)
    logs = np.log10(frequent.probabilities(frequent.times))
    logs[RARE] = 0

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = _NumberOf(frequent)
        chunks = itertools.count(TaskContext.get().partitionId() << 32)

        def out(docs: list[tuple[int, bool]], ids: list[np.ndarray]) -> pa.RecordBatch:
            lengths = np.array([len(x) for x in ids])
            place = np.repeat(np.arange(len(ids)), lengths)
            word = np.concatenate(ids)
            rare = word < 0
            known = np.where(rare, RARE, word)
            stats = [pa.array([doc for doc, _ in docs], pa.int64()), pa.array(lengths), pa.array(np.bincount(place, ~rare).astype(np.int64)), pa.array(np.bincount(place, logs[known]))]
            # Within the batch, rare words are numbered after the frequent ones.
            names, at = np.unique(word[rare], return_inverse=True)
            word[rare] = size + at
            names = np.concatenate([np.arange(size), names])
            before = np.roll(word, 1)  # every text ends with END, which also opens the next
            keys, times = np.unique((before * len(names) + word) * len(ids) + place, return_counts=True)
            keys, place = np.divmod(keys, len(ids))
            before, word = (names[x] for x in np.divmod(keys, len(names)))
            share = shares[np.maximum(before, RARE)]
            part = (before * 7919 + (word % share) * 104729) % (parts * 8)
            order = np.argsort(part, kind="stable")
            part, before, word, place, times = (x[order] for x in (part, before, word, place, times))
            first = np.flatnonzero(np.diff(part, prepend=-1))
            train = np.array([t for _, t in docs])
            columns = np.stack([np.maximum(before, RARE), np.maximum(word, RARE), place, 2 * times + train[place]]).astype("<u4")
            rows, chunk = [], next(chunks)
            for a, b in zip(first.tolist(), [*first[1:].tolist(), len(part)], strict=True):
                others = np.concatenate([x[a:b][x[a:b] < 0] for x in (before, word)])
                rows.append((chunk, int(part[a]), b - a, len(others), pa.compress(_byte_planes(columns[:, a:b]) + others.astype("<i8").tobytes(), "zstd", asbytes=True)))
            listed = pa.ListArray.from_arrays(pa.array([0] + [len(docs)] * len(rows), pa.int32()), pa.StructArray.from_arrays(stats, names=["doc", "n_tokens", "known", "base"]))
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)), listed], names=["chunk", "part", "size", "rare", "body", "docs"])

        docs, ids, held = [], [], 0
        for batch in batches:
            for doc, train, text in zip(batch.column("doc").to_pylist(), batch.column("train").to_pylist(), as_bytes(batch.column("text")), strict=True):
                words = number_of.of(_tokens(text))
                if docs and held + len(words) > words_at_once:
                    yield out(docs, ids)
                    docs, ids, held = [], [], 0
                docs.append((doc, train))
                ids.append(words)
                held += len(words)
        if docs:
            yield out(docs, ids)

    rows = texts.select("doc", "train", "text").mapInArrow(packed, f"chunk long, part int, size int, rare int, body binary, {_DOCS}")
    return checkpoint_partitioned(rows, parts, "part")


@dataclass
class _Part:
    """The bigrams of one part: distinct pairs with their training counts, and where each occurs.

    Words are numbered as in ``Frequent``, and from there on in the order of ``names``.
    """

    history: np.ndarray
    word: np.ndarray
    count: np.ndarray
    at: np.ndarray  # per occurrence: its pair, the number of its document in this part, and how often it is in it
    doc: np.ndarray
    times: np.ndarray
    names: np.ndarray
    places: list[np.ndarray]  # per packed row: places in the chunk of the documents with bigrams here

    @classmethod
    def unpacked(cls, rows: pa.Table, size: int) -> _Part:
        columns, others, all_places, held = [], [], [], 0
        for row in rows.select(["size", "rare", "body"]).to_pylist():
            body = pa.decompress(row["body"], 16 * row["size"] + 8 * row["rare"], "zstd", asbytes=True)
            before, word, place, times = _from_byte_planes(body, row["size"])
            names = np.frombuffer(body, "<i8", row["rare"], 16 * row["size"])
            others.append(np.split(names, [np.count_nonzero(before == RARE)]))
            places, doc = np.unique(place, return_inverse=True)
            columns.append((before.astype(np.int64), word.astype(np.int64), doc + held, times >> 1, (times >> 1) * (times & 1)))
            all_places.append(places)
            held += len(places)
        before, word, doc, times, train = (np.concatenate(c) for c in zip(*columns, strict=True))
        first, second = (np.concatenate(c) for c in zip(*others, strict=True))
        names, at = np.unique(np.concatenate([first, second]), return_inverse=True)
        before[before == RARE], word[word == RARE] = size + at[: len(first)], size + at[len(first) :]
        pairs, at = np.unique((before << 32) | word, return_inverse=True)
        return cls(pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(at, train, len(pairs)).astype(np.int64), at, doc, times, names, all_places)

    def word_counts(self, size: int) -> np.ndarray:
        """How often each of ``names`` follows a history of this part in training."""
        rare = self.word >= size
        return np.bincount(self.word[rare] - size, self.count[rare], len(self.names)).astype(np.int64)

    def sums(self, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Histories seen in training, and for each: bigrams by count, tokens of bigrams with larger counts, and the probability of all words seen after it."""
        seen = self.count > 0
        count = self.count[seen]
        history, at = np.unique(self.history[seen], return_inverse=True)
        values = [*(count == r for r in range(1, _DISCOUNTED + 2)), count * (count > _DISCOUNTED), lower[self.word[seen]]]
        return history, np.array([np.bincount(at, v, len(history)) for v in values], np.float64)


def _missing_counts(bigrams: DataFrame, words: DataFrame, parts: int, size: int) -> DataFrame:
    """``times`` of each rare ``word`` in training, for every part that has the word after a history but not all its occurrences."""

    def asked(rows: pa.Table) -> pa.Table:
        part = _Part.unpacked(rows, size)
        at = np.unique(part.word[part.word >= size]) - size
        return pa.table({"part": pa.repeat(rows["part"][0], len(at)), "word": part.names[at], "here": part.word_counts(size)[at]})

    asked_for = bigrams.groupBy("part").applyInArrow(asked, "part int, word long, here long")
    return checkpoint_partitioned(asked_for.join(words, "word").where("times > here").select("part", "word", "times"), parts, "part")


def good_turing(kinds: dict[int, int], most: int = _DISCOUNTED) -> np.ndarray:
    """Factors for counts 0 to ``most``, from how many bigrams have each count (Katz's form, so larger counts need none).

    Where the corpus is too small for a factor between 0 and 1, half a count is taken off instead.
    """
    factors = np.ones(most + 1)
    tail = (most + 1) * kinds.get(most + 1, 0) / max(kinds.get(1, 0), 1)
    for r in range(1, most + 1):
        raw = (r + 1) * kinds.get(r + 1, 0) / (r * max(kinds.get(r, 0), 1))
        value = (raw - tail) / (1 - tail) if tail < 1 else 0.0
        factors[r] = value if 0 < value < 1 else (r - 0.5) / r
    return factors


@dataclass
class Histories:
    """Discount factors for counts up to ``_DISCOUNTED``, and by history what its counts are multiplied with and its back-off weight."""

    factors: np.ndarray
    scales: np.ndarray
    weights: np.ndarray

    @staticmethod
    def balanced(factors: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scales and weights that make probabilities sum to one, from the sums of :class:`_Part`.

        At least half a count is always kept for words not seen after a history, also where all its followers are so
        frequent that none is discounted.
        """
        rest, seen = sums[-2:]
        r = np.arange(1, _DISCOUNTED + 1)
        total, kept = rest + r @ sums[:_DISCOUNTED], rest + (factors[1:] * r) @ sums[:_DISCOUNTED]
        scale = np.minimum(kept, total - 0.5) / kept
        return scale / total, (1 - scale * kept / total) / (1 - seen)


class _Scorer:
    """What parts of the bigrams compute, given the rows of a part and the counts that it lacks."""

    def __init__(self, frequent: Frequent):
        self.frequent, self.size = frequent, len(frequent.times)

    def opened(self, rows: pa.Table, missing: pa.Table) -> tuple[_Part, np.ndarray, np.ndarray]:
        """The part, and the training count and probability of each of its words."""
        part = _Part.unpacked(rows, self.size)
        counts = part.word_counts(self.size)
        counts[np.searchsorted(part.names, missing["word"].to_numpy())] = missing["times"].to_numpy()
        counts = np.concatenate([self.frequent.times, counts])
        return part, counts, self.frequent.probabilities(counts)

    def fit(self, bigrams: DataFrame, missing: DataFrame) -> Histories:
        """Discounts from all bigrams, and the weights of frequent histories. Those of other histories are known where their bigrams are."""
        names = [*(f"n{r}" for r in range(1, _DISCOUNTED + 2)), "rest", "seen"]

        def summed(rows: pa.Table, missing: pa.Table) -> pa.Table:
            part, _, lower = self.opened(rows, missing)
            history, sums = part.sums(lower)
            few = history < self.size
            others = sums[:, ~few].sum(axis=1, keepdims=True)
            return pa.table({"history": np.append(history[few], RARE)} | dict(zip(names, np.hstack([sums[:, few], others]), strict=True)))

        found = bigrams.groupBy("part").cogroup(missing.groupBy("part")).applyInArrow(summed, ", ".join(["history long", *(f"{n} double" for n in names)]))
        table = found.groupBy("history").agg(*(F.sum(n).alias(n) for n in names)).toArrow()  # one row per frequent word at most
        history, sums = table["history"].to_numpy(), np.array([table[n].to_numpy() for n in names])
        factors = good_turing({r: int(sums[r - 1].sum()) for r in range(1, _DISCOUNTED + 2)})
        scales, weights = np.ones(self.size), np.ones(self.size)
        own = history != RARE
        scales[history[own]], weights[history[own]] = Histories.balanced(factors, sums[:, own])
        return Histories(factors, scales, weights)

    def score(self, bigrams: DataFrame, missing: DataFrame, fitted: Histories) -> DataFrame:
        """Per document its tokens, those known, and its log10 probabilities under word counts and under the bigrams."""

        def scored(rows: pa.Table, missing: pa.Table) -> pa.Table:
            part, counts, lower = self.opened(rows, missing)
            history, sums = part.sums(lower)
            rare = history >= self.size
            scales, weights = (np.concatenate([x, np.ones(len(part.names))]) for x in (fitted.scales, fitted.weights))
            scales[history[rare]], weights[history[rare]] = Histories.balanced(fitted.factors, sums[:, rare])
            discounted = fitted.factors[np.where(part.count > _DISCOUNTED, 0, part.count)] * part.count
            p = np.where(part.count > 0, scales[part.history] * discounted, weights[part.history] * lower[part.word])
            # Frequent words are in the documents' own sums already.
            others = part.word >= self.size
            values = np.log10(p), others * np.log10(lower[part.word]), others & (counts[part.word] > 0)
            sums = np.array([np.bincount(part.doc, v[part.at] * part.times) for v in values])
            ends = np.cumsum([len(places) for places in part.places])
            # Places are stored as steps, which take a byte or so each.
            steps = [pa.compress(np.diff(places, prepend=np.uint32(0)).astype("<u4").tobytes(), "zstd", asbytes=True) for places in part.places]
            packed = [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in np.split(sums, ends[:-1], axis=1)]
            return pa.table({"chunk": rows["chunk"], "docs": rows["docs"], "size": np.diff(ends, prepend=0), "steps": pa.array(steps, pa.binary()), "sums": pa.array(packed, pa.binary())})

        def added(answers: pa.Table) -> pa.Table:
            docs = pc.list_flatten(answers["docs"]).combine_chunks()
            total = np.zeros((3, len(docs)))
            for size, steps, sums in zip(*(answers[c].to_pylist() for c in ("size", "steps", "sums")), strict=True):
                places = np.cumsum(np.frombuffer(pa.decompress(steps, 4 * size, "zstd", asbytes=True), "<u4"))
                total[:, places] += np.frombuffer(pa.decompress(sums, 24 * size, "zstd", asbytes=True)).reshape(3, -1)
            doc, tokens, known, base = docs.flatten()
            return pa.table({"doc": doc, "n_tokens": tokens, "n_known": known.to_numpy() + total[2].astype(np.int64), "base_score": base.to_numpy() + total[1], "score": total[0]})

        answers = bigrams.groupBy("part").cogroup(missing.groupBy("part")).applyInArrow(scored, f"chunk long, {_DOCS}, size long, steps binary, sums binary")
        return answers.groupBy("chunk").applyInArrow(added, "doc long, n_tokens long, n_known long, base_score double, score double")


def score_texts(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text", frequent_words: int = 1 << 18, part_words: int = 3_000_000) -> DataFrame:
    """Learn from the documents that ``train`` picks and score all of them, each as words and one end, with A-Z in lower case.

    Returns ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 under
    word counts plus one half) and ``score`` (log10 under the back-off model). A null text counts as
    empty. Ids must be integers. ``frequent_words`` (below two million) bounds what every task
    holds and changes no result.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text).alias("text"))
    words = count_words(texts).checkpoint()
    frequent = Frequent.of_words(words, frequent_words)
    parts = 1 + frequent.total // part_words
    bigrams = _packed_bigrams(texts, frequent, parts)
    missing = _missing_counts(bigrams, words, parts, len(frequent.times))
    scorer = _Scorer(frequent)
    scores = scorer.score(bigrams, missing, scorer.fit(bigrams, missing))
    return scores.select(F.col("doc").alias(doc_id), "n_tokens", "n_known", F.lit(frequent.total).cast("long").alias("train_tokens"), "base_score", "score")
