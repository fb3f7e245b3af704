"""Words, word hashes and word-run hashes that the text operators share.

A word is a run of bytes other than space and the control characters 0x09-0x0D. Hashes
are 64 bits wide and the same in every process, so they can be shuffled and joined on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Word -> 64-bit hash, computed on first use. Forgotten when ``limit`` words are held; words over 40 bytes never are."""

    def __init__(self, limit: int = 100_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 40:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order and low bits are as good as random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive symbols; empty when there are fewer."""
    count = len(symbols) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * _MULTIPLIER + symbols[k : k + count]
    return mixed(total)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a run of ``length`` that begins at one of ``starts``."""
    step = np.zeros(size + 1, np.int64)
    step[starts] += 1
    np.subtract.at(step, np.minimum(starts + length, size), 1)
    return np.cumsum(step[:-1]) > 0


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as UTF-8, one at a time; a null is an empty text."""
    for value in texts.cast(pa.binary()):
        yield value.as_py() or b""


def in_pieces(batches: Iterator[pa.Array], rows: int = 500) -> Iterator[pa.Array]:
    """The same rows in smaller arrays, so that a task holds the results of few texts at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` would also change accented letters, so it serves plain ASCII texts alone."""
    plain = F.octet_length(text) == F.char_length(text)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
