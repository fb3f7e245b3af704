"""Windows of text that occur more than once in a corpus, found exactly.

Neighbouring windows with the same anchor form a run. Runs are grouped by anchor:

- A run that occurs again as a whole is repeated; nothing else has to be known of it.
- Where different runs share an anchor, their texts are gathered in blocks, and a search that
  the caller chooses compares the windows inside each block.
- An anchor with more different runs than a block may hold is spread over all tasks, by the
  hashes of its windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwright.llm.anchors import window_hashes, window_runs
from tickwright.llm.text import WordHashes, as_bytes, mixed

_RUN = "doc long, anchor long, digest long, known boolean, lo int, hi int"
_PIECE = "anchor long, doc long, lo int, windows int, open boolean, piece binary"
_SPAN = "doc long, lo int, hi int"
#: Pieces that are searched at once, unless a single anchor has more. A search needs many times the memory of its texts.
_AT_ONCE = 2_000


@dataclass(frozen=True)
class Pieces:
    """Texts of a block in one array: the symbols, where each text begins, and how many windows begin in it."""

    symbols: np.ndarray
    first: np.ndarray
    windows: np.ndarray

    def starts(self) -> np.ndarray:
        """Where every window begins."""
        place = np.arange(self.windows.sum()) - np.repeat(np.cumsum(self.windows) - self.windows, self.windows)
        return np.repeat(self.first, self.windows) + place


#: Tells for every window in ``starts()`` whether it occurs at another place of the block.
Search = Callable[[Pieces, int], np.ndarray]


@dataclass(frozen=True)
class Unit:
    """What a window counts: ``bytes``, or ``words`` between spaces and control characters 0x09-0x0D."""

    window: int
    words: bool

    def cut(self, text: bytes) -> bytes | list[bytes]:
        return text.split() if self.words else text

    def symbols(self, parts: bytes | list[bytes], hashes: WordHashes) -> np.ndarray:
        return hashes.of(parts) if self.words else np.frombuffer(parts, np.uint8)

    def join(self, parts: bytes | list[bytes]) -> bytes:
        return b" ".join(parts) if self.words else bytes(parts)

    @property
    def power(self) -> int:
        """Anchors are the hashes of ``2 ** power`` units."""
        return 2 if self.words else 5


def _ranges(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of consecutive numbers as (first, last + 1)."""
    cut = np.flatnonzero(np.diff(starts) != 1) + 1
    first = np.concatenate([[0], cut]).astype(np.int64) if len(starts) else np.empty(0, np.int64)
    last = np.append(cut, len(starts)).astype(np.int64)[: len(first)]
    return starts[first], starts[last - 1] + 1


def _runs(unit: Unit):
    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            docs, rows = batch.column("doc").to_numpy(zero_copy_only=False), []
            for doc, text in zip(docs.tolist(), as_bytes(batch.column("text")), strict=True):
                symbols = unit.symbols(unit.cut(text), hashes)
                lo, hi, anchor = window_runs(symbols, unit.window, unit.power)
                if len(lo):
                    raw, size = symbols.tobytes(), symbols.itemsize
                    digests = [xxhash.xxh3_64_intdigest(raw[a * size : b * size]) for a, b in zip(lo.tolist(), (hi + unit.window - 1).tolist(), strict=True)]
                    digest = np.array(digests, np.uint64)
                    # Of runs that a text itself repeats, one stands for all in its group; the rest are settled and go anywhere.
                    _, first, which, times = np.unique(digest, return_index=True, return_inverse=True, return_counts=True)
                    again = first[which] != np.arange(len(digest))
                    anchor = np.where(again, mixed(digest + lo.astype(np.uint64) + np.uint64(doc & 0xFFFFFFFF)), anchor)
                    rows.append((np.full(len(lo), doc), anchor.view(np.int64), digest.view(np.int64), times[which] > 1, lo.astype(np.int32), hi.astype(np.int32)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], names=["doc", "anchor", "digest", "known", "lo", "hi"])

    return runs


def _cut_pieces(unit: Unit):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(batch.column("doc"), as_bytes(batch.column("text")), batch.column("places"), strict=True):
                if places.is_valid:
                    parts = unit.cut(text)
                    for p in places.as_py():
                        rows.append((p["anchor"], doc.as_py(), p["lo"], p["hi"] - p["lo"], p["open"], unit.join(parts[p["lo"] : p["hi"] + unit.window - 1])))
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["anchor", "doc", "lo", "windows", "open", "piece"])

    return cut


def _gather(unit: Unit, table: pa.Table, hashes: WordHashes) -> Pieces:
    parts = [unit.symbols(unit.cut(p), hashes) for p in as_bytes(table.column("piece").combine_chunks())]
    lengths = np.array([len(p) for p in parts])
    return Pieces(np.concatenate(parts), np.cumsum(lengths) - lengths, table.column("windows").to_numpy().astype(np.int64))


def _search_blocks(unit: Unit, search: Search):
    """Compares the pieces of whole anchors, few anchors at a time; they must arrive in order of anchor."""

    def compare(table: pa.Table, hashes: WordHashes) -> pa.RecordBatch:
        pieces = _gather(unit, table, hashes)
        owner = np.repeat(np.arange(len(pieces.first)), pieces.windows)
        place = pieces.starts() - pieces.first[owner]
        found = search(pieces, unit.window) & table.column("open").to_numpy(zero_copy_only=False).astype(bool)[owner]
        # Windows of different pieces are kept apart by a gap, so that each range stays inside one piece.
        lo, hi = _ranges((owner * (1 << 32) + place)[found])
        which, lo = lo >> 32, lo & 0xFFFFFFFF
        hi = ((hi - 1) & 0xFFFFFFFF) + 1
        base = table.column("lo").to_numpy()[which]
        return pa.RecordBatch.from_arrays([pa.array(table.column("doc").to_numpy()[which]), pa.array((base + lo).astype(np.int32)), pa.array((base + hi).astype(np.int32))], names=["doc", "lo", "hi"])

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        held: list[pa.RecordBatch] = []
        rows = 0
        for part in (batch.slice(at, _AT_ONCE) for batch in batches for at in range(0, len(batch), _AT_ONCE)):
            held.append(part)
            rows += len(part)
            if rows >= _AT_ONCE:
                table = pa.Table.from_batches(held)
                anchors = table.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
                if whole:
                    yield compare(table.slice(0, whole), hashes)
                    held, rows = table.slice(whole).to_batches(), rows - whole
        if rows:
            yield compare(pa.Table.from_batches(held), hashes)

    return blocks


def _hash_windows(unit: Unit):
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            if len(batch):
                pieces = _gather(unit, pa.Table.from_batches([batch]), hashes)
                starts, owner = pieces.starts(), np.repeat(np.arange(len(batch)), pieces.windows)
                at = (starts - pieces.first[owner] + batch.column("lo").to_numpy()[owner]).astype(np.int32)
                names, is_open = ["doc", "at", "open", "hash"], batch.column("open").to_numpy(zero_copy_only=False).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(batch.column("doc").to_numpy()[owner]), pa.array(at), pa.array(is_open[owner]), pa.array(window_hashes(pieces.symbols, unit.window)[starts].view(np.int64))],
                    names=names,
                )

    return hashed


def repeated_windows(texts: DataFrame, unit: Unit, search: Search, block: int = 8_000) -> DataFrame:
    """For each ``doc`` of ``texts`` with repeated windows, ``spans``: ranges (lo, hi) of their starts, hi exclusive.

    A window is repeated if its content also starts anywhere else, in the same text or another.
    Null and short texts have no windows. Ids must be unique.
    """
    runs = texts.mapInArrow(_runs(unit), _RUN).repartition("anchor")
    same, anchor = Window.partitionBy("anchor", "digest"), Window.partitionBy("anchor")
    marked = runs.withColumns({"copies": F.count("*").over(same), "nth": F.row_number().over(same.orderBy("doc", "lo"))})
    marked = marked.withColumn("kinds", F.sum((F.col("nth") == 1).cast("long")).over(anchor))
    whole = marked.where("copies > 1 or known").select("doc", "lo", "hi")

    different = marked.where("kinds > 1 and nth = 1")
    place = F.struct("lo", "hi", "anchor", ((F.col("copies") == 1) & ~F.col("known")).alias("open"))

    def pieces(chosen: DataFrame) -> DataFrame:
        return texts.join(chosen.groupBy("doc").agg(F.collect_list(place).alias("places")), "doc", "left").select("doc", "text", "places").mapInArrow(_cut_pieces(unit), _PIECE)

    compared = pieces(different.where(F.col("kinds") <= block)).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search_blocks(unit, search), _SPAN)
    wide = pieces(different.where(F.col("kinds") > block)).mapInArrow(_hash_windows(unit), "doc long, at int, open boolean, hash long")
    again = wide.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    spread = wide.where("open").join(again, "hash", "left_semi").select("doc", F.col("at").alias("lo"), (F.col("at") + 1).alias("hi"))
    return whole.union(compared).union(spread).groupBy("doc").agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))


def cover(spans: list[dict], window: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a window that starts in one of the spans."""
    step = np.zeros(size + 1, np.int64)
    if spans:
        np.add.at(step, [s["lo"] for s in spans], 1)
        np.subtract.at(step, [s["hi"] + window - 1 for s in spans], 1)
    return np.cumsum(step[:-1]) > 0
