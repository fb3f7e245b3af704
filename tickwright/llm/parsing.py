"""Removal of passages that occur more than once, by relative Lempel-Ziv parsing.

Texts that share an anchor form a reference block, indexed by its windows. Each text is cut
greedily into factors: from the current word, the longest stretch that also stands elsewhere
in the block. A factor as long as a window is a repeated span. Windows that reach over the
end of a factor are looked up on their own, so none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.anchors import window_hashes
from tickwright.llm.repeats import Pieces, Unit, as_bytes, cover, repeated_windows


def factor_windows(pieces: Pieces, window: int) -> np.ndarray:
    """Which windows lie in a factor; all texts of the block are parsed side by side."""
    starts, symbols = pieces.starts(), pieces.symbols
    hashes = window_hashes(symbols, window)[starts]
    order = np.argsort(hashes, kind="stable")
    same = np.concatenate([hashes[order[1:]] == hashes[order[:-1]], [False]])
    source = np.full(len(starts), -1)  # another window with the same words
    source[order[1:][same[:-1]]] = order[:-1][same[:-1]]
    source[order[:-1][same[:-1]]] = order[1:][same[:-1]]
    text_end = np.append(pieces.first[1:], len(symbols))
    owner = np.repeat(np.arange(len(pieces.first)), pieces.windows)
    last = np.cumsum(pieces.windows)
    at = last - pieces.windows
    found = np.zeros(len(starts) + 1, np.int64)
    going = np.flatnonzero(at < last)
    while len(going):
        here = at[going]
        other = source[here]
        hit = other >= 0
        here, other, lengths = here[hit], other[hit], np.full(hit.sum(), window)
        # Extend each factor word by word up to the end of its text or of its source's.
        most = np.minimum(text_end[owner[here]] - starts[here], text_end[owner[other]] - starts[other])
        longer = np.flatnonzero(lengths < most)
        while len(longer):
            agree = symbols[starts[here[longer]] + lengths[longer]] == symbols[starts[other[longer]] + lengths[longer]]
            longer = longer[agree]
            lengths[longer] += 1
            longer = longer[lengths[longer] < most[longer]]
        covered = lengths - window + 1
        np.add.at(found, here, 1)
        np.subtract.at(found, np.minimum(here + covered, last[owner[here]]), 1)
        step = np.ones(len(going), np.int64)
        step[hit] = covered
        at[going] += step
        going = going[at[going] < last[going]]
    return np.cumsum(found[:-1]) > 0


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """Each document with ``kept``: its words, joined by spaces, without those in a run of ``length`` words that starts elsewhere too.

    Also returns ``n_words`` and ``n_removed``. Runs are judged on the input, so all copies go. A
    null text has no words. Ids must be unique, integer and not null.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    spans = repeated_windows(texts, Unit(length, words=True), factor_windows)

    @F.arrow_udf("kept string, n_words long, n_removed long")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, sizes, removed = [], [], []
        for t, s in zip(as_bytes(texts), spans, strict=True):
            words = t.split()
            gone = cover(s.as_py(), length, len(words)).tolist() if s.is_valid else []
            rest = [w for w, g in zip(words, gone, strict=True) if not g] if gone else words
            kept.append(b" ".join(rest).decode())
            sizes.append(len(words))
            removed.append(len(words) - len(rest))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())], names=["kept", "n_words", "n_removed"])

    joined = texts.join(spans, "doc", "left").select("doc", remove("text", "spans").alias("r"))
    return joined.select(F.col("doc").alias(doc_id), "r.*")
