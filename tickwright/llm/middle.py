"""Fill-in-the-middle training texts: a document cut in three and reordered, so that a model learns to fill gaps.

Cuts are chosen by character, but a text is stored as UTF-8. A set of the bytes at which characters begin translates
between the two: blocks of 65,536 positions, each kept as a run, a sorted array or a bitmap, whichever is smallest,
with the number of members before each block. Selecting the k-th member finds its block by binary search, then
the position within the block. Only the offsets leave the Python worker; Spark cuts and joins the text itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 1 << 16
ARRAY_LIMIT = 4096
#: Stand before prefix, suffix and middle in an output text.
MARKERS = ("<P>", "<S>", "<M>")


class Run:
    """All positions of a block from ``first`` on."""

    def __init__(self, first: int):
        self.first = first

    def select(self, k: int) -> int:
        return self.first + k


class Array:
    """Few positions, as a sorted list."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.positions[k])


class Bitmap:
    """One bit for each position of a block, with the number of members up to each byte of the map."""

    def __init__(self, flags: np.ndarray):
        self.bits = np.packbits(flags)
        self.until = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)

    def select(self, k: int) -> int:
        byte = int(np.searchsorted(self.until, k, "right"))
        before = int(self.until[byte - 1]) if byte else 0
        return byte * 8 + int(np.flatnonzero(np.unpackbits(self.bits[byte : byte + 1]))[k - before])


class CharacterStarts:
    """The bytes of a UTF-8 text at which a character begins, and its end."""

    def __init__(self, text: bytes):
        self.end = len(text)
        data = np.frombuffer(text, np.uint8)
        self.containers: list[Run | Array | Bitmap] = []
        sizes = []
        for start in range(0, len(data), BLOCK):
            flags = (data[start : start + BLOCK] & 0xC0) != 0x80
            size = int(np.count_nonzero(flags))
            first = int(flags.argmax())
            if size == len(flags) - first:
                self.containers.append(Run(first))
            elif size <= ARRAY_LIMIT:
                self.containers.append(Array(np.flatnonzero(flags)))
            else:
                self.containers.append(Bitmap(flags))
            sizes.append(size)
        self.until = np.cumsum(sizes, dtype=np.int64)

    def __len__(self) -> int:
        """Number of characters."""
        return int(self.until[-1]) if len(self.until) else 0

    def select(self, k: int) -> int:
        """The byte at which character ``k`` begins; the end of the text for its length."""
        if k == len(self):
            return self.end
        block = int(np.searchsorted(self.until, k, "right"))
        return block * BLOCK + self.containers[block].select(k - (int(self.until[block - 1]) if block else 0))


_CUT = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second", "first_byte", "second_byte")])


@F.arrow_udf(_CUT)
def cut_text(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Both cuts of each text, in characters and in bytes: the two numbers modulo one more than its length, in order."""
    rows = []
    for raw, a, b in zip(text.cast(pa.binary()), one.to_pylist(), other.to_pylist(), strict=True):
        starts = CharacterStarts(raw.as_py() or b"")
        n = len(starts)
        first, second = sorted((a % (n + 1), b % (n + 1)))
        rows.append((n, first, second, starts.select(first), starts.select(second)))
    columns = zip(*rows, strict=True) if rows else ([] for _ in _CUT.names)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _CUT.names)


def fill_in_middle(docs: DataFrame, *, seed: int = 1, cut_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Reorder ``cut_percent`` of the documents as prefix, suffix, middle, or suffix, prefix, middle for some of them.

    Returns doc_id, n (characters), form (``psm``, ``spm`` or ``plain``), prefix_chars, middle_chars (null if plain) and
    output. Every choice follows from ``seed`` and the id alone, so a job gives the same texts whenever it runs. Empty
    texts, nulls (taken as empty) and texts that hold a marker themselves stay plain. Repeated rows are treated alike,
    a null id as an empty one; other columns are ignored.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    numbers = [F.conv(F.substring(drawn, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    cut = docs.select("doc_id", text.alias("text"), *[n.alias(f"h{k}") for k, n in enumerate(numbers)])
    cut = cut.select("doc_id", "text", "h2", "h3", cut_text("text", "h0", "h1").alias("cut"))
    plain = (F.col("text") == "") | (F.col("h2") % 100 >= cut_percent)
    for marker in MARKERS:
        plain = plain | F.contains("text", F.lit(marker))
    form = F.when(plain, "plain").when(F.col("h3") % 100 < suffix_first_percent, "spm").otherwise("psm")

    raw = F.col("text").cast("binary")
    start, end = F.col("cut.first_byte").cast("int"), F.col("cut.second_byte").cast("int")
    prefix, middle, suffix = (part.cast("string") for part in (F.substring(raw, F.lit(1), start), F.substring(raw, start + 1, end - start), F.substring(raw, end + 1, F.octet_length(raw))))
    p, s, m = (F.lit(marker) for marker in MARKERS)
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
    cut = cut.withColumn("form", form)
    return cut.select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(F.col("form") != "plain", F.col("cut.first")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        output.otherwise(F.concat(s, suffix, p, prefix, m, middle)).alias("output"),
    )


def restore_text(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    part = F.split(output, "|".join(MARKERS))
    second, third, last = (F.get(part, F.lit(k)) for k in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(second, last, third)).otherwise(F.concat(third, last, second))
