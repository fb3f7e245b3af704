"""WARC archives as a Spark data source, and web pages archived with each repeated payload stored once.

    register_warc(spark)
    spark.read.format("warc").schema("record_id string, target_uri string").load(folder).where("record_type = 'response'")

Reading: whole files are dealt to tasks by size. Of each record the headers are parsed first; filters on
them, such as one on the record type, are pushed down, and a payload is inflated only if the record passes and
the schema asks for ``payload``. Archives may be plain or have one gzip member per record, as is usual.

Writing: one or more files per task, listed in a commit file once the whole job has succeeded. Files that a lost
executor or a repeated task left behind are not in that list and are never read.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    StringContains,
    StringEndsWith,
    StringStartsWith,
    WriterCommitMessage,
)

from tickwright.session import fresh_path

#: Columns a reader can ask for; a record without the header has null. ``payload`` is what follows the HTTP headers.
WARC_SCHEMA = "record_id string, record_type string, date string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"

#: Columns that are headers of a record as they stand.
HEADERS = {"record_type": "warc-type", "date": "warc-date", "target_uri": "warc-target-uri", "record_id": "warc-record-id", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}

COMMITTED = "_committed-"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PUSHED = (EqualTo, In, StringStartsWith, StringEndsWith, StringContains, IsNull, IsNotNull)


def _hex_digest(text: str) -> str:
    """The digest of a header such as ``sha1:<base 32>`` in lower-case hexadecimal."""
    value = text.partition(":")[2] or text
    try:
        return base64.b32decode(value).hex() if len(value) == 32 else value.lower()
    except binascii.Error:
        return value.lower()


def _header_value(headers: dict[str, str], column: str) -> str | None:
    value = headers.get(HEADERS[column])
    if value is None:
        return None
    if column in ("record_id", "refers_to"):
        return value.removeprefix("<").removesuffix(">")
    return _hex_digest(value) if column == "payload_digest" else value


def _holds(test: Filter, value: str | None) -> bool:
    if isinstance(test, IsNull):
        return value is None
    if value is None:
        return False
    if isinstance(test, EqualTo):
        return value == test.value
    if isinstance(test, In):
        return value in test.value
    if isinstance(test, StringStartsWith):
        return value.startswith(test.value)
    if isinstance(test, StringEndsWith):
        return value.endswith(test.value)
    return isinstance(test, IsNotNull) or test.value in value


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; a line that starts with a blank continues the one before."""
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


class _Record:
    """The record at offset ``start`` of an open archive, read only as far as it is asked for."""

    def __init__(self, file: io.BufferedReader, start: int):
        self.file, self.start, self.at = file, start, start
        self.held = bytearray()
        file.seek(start)
        begin = file.read(24)
        self.inflater = zlib.decompressobj(31) if begin[:2] == b"\x1f\x8b" else None
        # A gzip member may name its own length in the extra field "sl".
        named = self.inflater and len(begin) == 24 and begin[3] & 4 and begin[12:16] == b"sl\x08\x00"
        self.next = start + struct.unpack("<I", begin[16:20])[0] if named else None
        self.empty = not begin

    def _grow(self, size: int) -> bool:
        """Hold about ``size`` more bytes; False at the end."""
        raw = self.inflater.unconsumed_tail if self.inflater else b""
        if not raw:
            self.file.seek(self.at)
            raw = self.file.read(1 << 14 if self.inflater else size)
            self.at += len(raw)
        if self.inflater is None:
            self.held += raw
            return bool(raw)
        more = self.inflater.decompress(raw, size)
        self.held += more
        if self.inflater.eof:
            self.next = self.at = self.at - len(self.inflater.unused_data)
            return False
        return bool(raw or more)

    def until(self, mark: bytes) -> bytes:
        """The bytes up to and with ``mark``."""
        seen = 0
        while (found := self.held.find(mark, max(seen - len(mark), 0))) < 0:
            seen = len(self.held)
            if not self._grow(2048) and self.held.find(mark, max(seen - len(mark), 0)) < 0:
                raise EOFError(f"the record at byte {self.start} ends within its headers")
        return self._take(found + len(mark))

    def _take(self, size: int) -> bytes:
        taken = bytes(self.held[:size])
        del self.held[:size]
        return taken

    def read(self, size: int) -> bytes:
        while len(self.held) < size:
            if not self._grow(size - len(self.held)) and len(self.held) < size:
                raise EOFError(f"the record at byte {self.start} ends within its block")
        return self._take(size)

    def end(self, length: int) -> int:
        """Where the next record begins, given the whole ``length`` of this one if it isn't compressed."""
        if self.inflater is None:
            return self.start + length
        while self.next is None:
            self.held.clear()
            if not self._grow(1 << 20) and self.next is None:
                raise EOFError(f"the record at byte {self.start} ends within its gzip member")
        return self.next


def _parse(file: io.BufferedReader, columns: list[str], tests: list[tuple[str, Filter]]) -> Iterator[tuple]:
    """Rows of ``columns`` for the records of an open archive that pass all ``tests`` of their headers."""
    start = 0
    while not (record := _Record(file, start)).empty:
        head = record.until(b"\r\n\r\n")
        headers = _fields(head)
        size = int(headers["content-length"])
        if all(_holds(test, _header_value(headers, column)) for column, test in tests):
            row = {column: _header_value(headers, column) for column in columns if column in HEADERS}
            if "payload" in columns or "payload_bytes" in columns:
                left, http = size, {}
                if headers.get("content-type", "").startswith("application/http"):
                    block = record.until(b"\r\n\r\n")
                    left, http = size - len(block), _fields(block)
                # A revisit stores the HTTP headers of the page alone, which tell its length.
                revisit = headers.get("warc-type") == "revisit"
                row["payload_bytes"] = int(http.get("content-length", left)) if revisit else left
                row["payload"] = record.read(left) if "payload" in columns and not revisit else None
            yield tuple(row[column] for column in columns)
        start = record.end(len(head) + size + 4)


@dataclass
class _Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.columns = schema.fieldNames()
        unknown = set(self.columns) - {column.split()[0] for column in WARC_SCHEMA.split(", ")}
        if unknown:
            raise ValueError(f"a WARC record has no columns {sorted(unknown)}")
        self.schema, self.path = schema, options["path"]
        self.tasks, self.task_bytes = int(options.get("tasks", 1)), int(options.get("task_bytes", 128 << 20))
        self.tests: list[tuple[str, Filter]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, _PUSHED) and f.attribute[0] in HEADERS:
                self.tests.append((f.attribute[0], f))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        files = _archives(self.path)
        most = min(self.task_bytes, -(-sum(size for _, size in files) // self.tasks))
        parts: list[list[str]] = []
        held = most
        for path, size in files:
            if held + size > most:
                parts.append([])
                held = 0
            parts[-1].append(path)
            held += size
        return [_Files(p) for p in parts] or [_Files([])]

    def read(self, partition: _Files, batch_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
        kinds = {T.LongType: pa.int64(), T.BinaryType: pa.binary()}
        schema = pa.schema([(f.name, kinds.get(type(f.dataType), pa.string())) for f in self.schema.fields])

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            values = list(zip(*rows, strict=True)) if rows else [[] for _ in schema]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, schema.types, strict=True)], schema=schema)

        rows, held = [], 0
        for path in partition.paths:
            store, name = pyarrow.fs.FileSystem.from_uri(path)
            with io.BufferedReader(store.open_input_file(name), 1 << 20) as file:
                for row in _parse(file, self.columns, self.tests):
                    rows.append(row)
                    held += 200 + sum(len(v) for v in row if isinstance(v, bytes))
                    if held >= batch_bytes:
                        yield batch(rows)
                        rows, held = [], 0
        yield batch(rows)


def _archives(path: str) -> list[tuple[str, int]]:
    """URI and size of each archive under ``path``, itself a file or a folder. In a folder with commit files, only what these list."""
    store, name = pyarrow.fs.FileSystem.from_uri(path)
    base = path[: len(path) - len(name)] if path.endswith(name) else path[: path.rindex(name.rstrip("/"))]
    if store.get_file_info(name).type == pyarrow.fs.FileType.File:
        return [(path, store.get_file_info(name).size)]
    found = sorted(store.get_file_info(pyarrow.fs.FileSelector(name)), key=lambda f: f.path)
    commits = [f for f in found if f.base_name.startswith(COMMITTED)]
    archives = [f for f in found if f.base_name.endswith((".warc", ".warc.gz"))]
    if commits:
        listed = {n for c in commits for n in json.loads(store.open_input_file(c.path).read())}
        archives = [f for f in archives if f.base_name in listed]
    return [(base + f.path, f.size) for f in archives]


def _one_line(value: str) -> str:
    """A header value, in which a line end would begin a new header."""
    return re.sub(r"[\r\n]+", lambda m: "".join(f"%{ord(c):02X}" for c in m[0]), value)


def _layout(row: dict, now: str) -> bytes:
    """A record as it stands in an archive."""
    kind, payload = row["record_type"], row["payload"] or b""
    size = len(payload) if row.get("payload_bytes") is None else row["payload_bytes"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    stored = b"" if kind == "revisit" else payload
    headers = [("WARC-Type", kind), ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", row.get("date") or now)]
    if row.get("target_uri") is not None:
        headers.append(("WARC-Target-URI", row["target_uri"]))
    if row.get("payload_digest") is not None:
        headers.append(("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()))
    if row.get("refers_to") is not None:
        headers += [("WARC-Refers-To", f"<{row['refers_to']}>"), ("WARC-Profile", SAME_PAYLOAD)]
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(http) + len(stored)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {_one_line(value)}\r\n" for name, value in headers) + "\r\n"
    return b"".join((head.encode(), http, stored, b"\r\n\r\n"))


def _gzip_member(data: bytes, level: int) -> bytes:
    """``data`` as a gzip member that names its own length, so that readers can step over it."""
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    size = len(body) + 32
    extra = b"\x0c\x00sl\x08\x00" + struct.pack("<II", size, len(data)) if max(size, len(data)) < 1 << 32 else b""
    flags = b"\x04" if extra else b"\x00"
    return b"".join((b"\x1f\x8b\x08", flags, bytes(5), b"\xff", extra, body, struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)))


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"].rstrip("/")
        self.level, self.file_bytes = int(options.get("compression_level", 6)), int(options.get("file_bytes", 1 << 30))
        self.now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = pyarrow.fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        names: list[str] = []
        file, size = None, 0
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: column[k].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                data = _layout(row, self.now)
                if self.level:
                    data = _gzip_member(data, self.level)
                if file is None or size + len(data) > self.file_bytes:
                    if file:
                        file.close()
                    names.append(f"pages-{uuid.uuid4().hex}.warc" + (".gz" if self.level else ""))
                    file, size = store.open_output_stream(f"{folder}/{names[-1]}", compression=None), 0
                file.write(data)
                size += len(data)
        if file:
            file.close()
        return _Written(names)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = pyarrow.fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{COMMITTED}{uuid.uuid4().hex}.json") as file:
            file.write(json.dumps([name for m in messages if m for name in m.names]).encode())


class WarcDataSource(DataSource):
    """``path`` is a folder or one archive. Other options: ``tasks`` and ``task_bytes`` (reading), ``compression_level`` (0: plain) and ``file_bytes`` (writing)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return WARC_SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return WarcReader(schema, dict(self.options))

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return WarcWriter(dict(self.options))


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, and let Spark push filters down to Python data sources."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def read_warc(spark: SparkSession, path: str, columns: str = WARC_SCHEMA) -> DataFrame:
    """The records of the archives at ``path``, dealt over all cores; ``columns`` is a part of :data:`WARC_SCHEMA`."""
    register_warc(spark)
    return spark.read.format("warc").schema(columns).option("tasks", str(spark.sparkContext.defaultParallelism)).load(path)


def _find_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload a page with a larger id holds as well: page_id, digest (SHA-1) and refers_to, the largest such id.

    Payloads under ``least_bytes`` are never revisits. Ids are counted in 64 groups, and a digest is joined back
    once for each group in which it occurs, so that a payload that a third of all pages share is no hot key.
    """
    group = F.pmod("page_id", F.lit(64)).cast("int")
    digests = pages.where(F.octet_length("html") >= least_bytes).select("page_id", "digest", group.alias("part"))
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"), F.expr("bit_or(shiftleft(1L, part))").alias("parts"))
    bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda k: F.getbit("parts", k) == 1)
    shared = shared.where("first < refers_to").select("digest", "refers_to", F.explode(bits).alias("part"))
    return digests.join(shared, ["digest", "part"]).where("page_id < refers_to").select("page_id", "digest", "refers_to")


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Write each page (page_id, url, html) as a WARC record into the folder ``path``.

    Of pages that share a payload of ``least_bytes`` or more, the one with the largest id is stored; the others become
    revisit records that refer to it. A null html is an empty payload, a null url leaves the header out. Each of several
    rows with the same id is written by its own payload. Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("html"), F.unhex(F.sha1(payload)).alias("digest"))
    # As a stored table the revisits have a known size: Spark sends few to every task and shuffles the pages only if there are many.
    found = fresh_path(spark, "revisits")
    _find_revisits(pages, least_bytes).distinct().write.parquet(found)
    revisit = F.col("refers_to").isNotNull()
    records = pages.join(spark.read.parquet(found), ["page_id", "digest"], "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("urn:page:"), F.col("refers_to").cast("string")).alias("refers_to"),
        F.lower(F.hex("digest")).alias("payload_digest"),
        F.octet_length("html").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("html")).alias("payload"),
    )
    register_warc(spark)
    records.write.format("warc").mode("append").save(path)
