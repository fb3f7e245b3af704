"""Byte-pair encoding and decoding of text columns with a public tokenizer's vocabulary.

Each batch of texts is cut into words; the words not met before are merged together: their
symbols lie in one flat array, every round finds all known pairs by binary search over the
sorted pair keys, and each word merges the occurrences of its lowest-ranked pair. Token ids
travel packed as little-endian unsigned 32-bit integers, the usual form of training shards.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.llm.text import as_bytes

#: Contractions, words, numbers, other symbols (each with one leading space), then white space.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_LATIN = [chr(c) for c in range(256)]


def _latin_pattern() -> re.Pattern[str]:
    """The same pattern for texts without characters beyond U+00FF, which the standard library matches faster."""
    letters, numbers, spaces = (
        "".join(re.escape(c) for c in _LATIN if regex.match(kind, c)) for kind in (r"\p{L}", r"\p{N}", r"\p{White_Space}")
    )
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


_NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class BytePairCodec:
    """Vocabulary, merge table and a bounded memory of words already merged."""

    def __init__(self, tokenizer_file: str, remembered_words: int = 400_000):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        self.size = len(self.token_bytes)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged_ids = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.remembered_words = remembered_words
        self.known: dict[str, bytes] = {}
        self.words, self.latin_words = regex.compile(WORD_PATTERN), _latin_pattern()
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The packed token ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            known = (self.pair_keys[at] == keys) & (owner[:-1] == owner[1:])
            ranks = np.append(np.where(known, self.pair_ranks[at], _NO_RANK), _NO_RANK)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(owner)))
            finished = lowest == _NO_RANK
            if finished.any():
                done.append((owner[finished], symbols[finished]))
            hits = np.flatnonzero((ranks == lowest) & ~finished)
            # A pair of equal symbols can overlap itself; within such a run every second occurrence merges.
            run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            place = np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))
            hits = hits[place % 2 == 0]
            symbols[hits] = self.merged_ids[ranks[hits]]
            keep = ~finished
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owners, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        packed = ids[np.argsort(owners, kind="stable")].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(owners, minlength=len(words))) * 4
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _words(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.words.findall(text)
        return self.latin_words.findall(text)

    def _pieces(self, text: str) -> list[str]:
        """The words of a text; special tokens in it stand alone."""
        if not self.specials or not any(s in text for s in self.special):
            return self._words(text)
        found: list[str] = []
        for part in self.specials.split(text):
            found += [part] if part in self.special else self._words(part)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        cut = [self._pieces(t) for t in texts]
        if len(self.known) > self.remembered_words:
            self.known.clear()
        self.known.update({s: np.array([i], "<u4").tobytes() for s, i in self.special.items()})
        new = [w for w in set().union(*cut) if w not in self.known]
        if new:
            self.known.update(zip(new, self.merge([w.encode() for w in new]), strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def encode_text(text: Column, codec: BytePairCodec, chunk_chars: int = 1_000_000) -> Column:
    """Token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens. Texts are merged in chunks of about ``chunk_chars``
    characters, which bounds memory; a longer text is a chunk of its own.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        out: list[bytes] = []
        chunk: list[str] = []
        held = 0
        for raw in as_bytes(texts):
            chunk.append(raw.decode())
            held += len(raw)
            if held >= chunk_chars:
                out += codec.encode(chunk)
                chunk, held = [], 0
        return pa.array(out + codec.encode(chunk), pa.binary())

    return encode(text)


def decode_tokens(packed: Column, codec: BytePairCodec) -> Column:
    """The text of each packed list of token ids; null or empty gives an empty text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array((codec.decode(x.as_py() or b"") for x in ids), pa.string())

    return decode(packed)
