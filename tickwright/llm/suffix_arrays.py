"""Removal of byte strings that occur more than once, by suffix arrays over shards of the corpus.

A shard holds the texts around shared anchors. Its suffixes are sorted by Larsson-Sadakane
refinement: ranks by the first 8 bytes, then 16, 32 and so on from the ranks already known,
while suffixes that stand alone are left as they are. Neighbours in that order which share a
whole window are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.repeats import Pieces, Unit, as_bytes, cover, repeated_windows


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, the place of its group in sorted order, and whether the group has others."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(keys)))
    ranks, shared = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    ranks[order] = np.repeat(first, size)
    shared[order] = np.repeat(size > 1, size)
    return ranks, shared


def refine_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``depth`` bytes, a power of two from 8; equal ranks mean equal bytes.

    Beyond the end of the text lie zeros.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    keys = np.zeros(len(text), np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k : k + len(text)]
    ranks, shared = _ranked(keys)
    open_ = np.flatnonzero(shared)
    length = 8
    while length < depth and len(open_):
        follow = open_ + length
        after = np.where(follow < len(text), ranks[np.minimum(follow, len(text) - 1)] + 1, 0)
        place, shared = _ranked(ranks[open_] * (len(text) + 1) + after)
        # A group keeps its place in the whole order; its members move up by their place inside it.
        base = ranks[open_]
        groups, at = np.unique(base, return_inverse=True)
        lowest = np.full(len(groups), len(text), np.int64)
        np.minimum.at(lowest, at, place)
        ranks[open_] = base + place - lowest[at]
        open_ = open_[shared]
        length *= 2
    return ranks


def search_suffixes(pieces: Pieces, window: int) -> np.ndarray:
    """Which windows share all their bytes with a neighbour in suffix order."""
    depth = 1 << (window.bit_length() - 1)
    ranks, starts = refine_suffixes(pieces.symbols, depth), pieces.starts()
    _, shared = _ranked(ranks[starts] * len(ranks) + ranks[starts + window - depth])
    return shared


def drop_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Each document with ``kept``: its UTF-8 bytes without those in a string of ``length`` bytes that starts elsewhere too.

    Also returns ``n_bytes``, ``n_removed`` and ``n_spans``, the removed runs. Strings are judged on
    the input, so all copies go. A null text counts as empty. Ids must be unique, integer and not null.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    spans = repeated_windows(texts, Unit(length, words=False), search_suffixes)

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for t, s in zip(as_bytes(texts), spans, strict=True):
            gone = cover(s.as_py(), length, len(t)) if s.is_valid else np.zeros(len(t), bool)
            runs = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
            rows.append((np.frombuffer(t, np.uint8)[~gone].tobytes(), len(t), int(gone.sum()), int(runs)))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = texts.join(spans, "doc", "left").select("doc", remove("text", "spans").alias("r"))
    return joined.select(F.col("doc").alias(doc_id), "r.*")
