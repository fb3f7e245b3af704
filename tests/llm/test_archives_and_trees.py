"""Archives, reordered texts and hash trees against plain Python, on small tables with odd rows."""

from __future__ import annotations

import gzip
import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwright.llm import jobs, merkle, middle, warc

DOC_DDL = "doc_id long, text string, lang string, source string, n_chars long"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def saved(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


# --- archives -----------------------------------------------------------------------------------------------------

LONG = "<p>ü</p>" * 200
# Made-up pages: repeated payloads, short and empty ones, a null, a line end in a URL, and a payload that looks like a record.
PAGES = [
    (1, "https://a.example/1", LONG),
    (2, "https://a.example/2", LONG),
    (7, None, LONG),
    (3, "https://b.example/x\r\nWARC-Type: metadata", "short"),
    (4, "https://b.example/4", "short"),
    (5, "https://b.example/5", ""),
    (6, "https://c.example/6", None),
    (8, "https://c.example/8", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" * 40),
]


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit("clash"))


def test_archived_pages(spark, tmp_path):
    got = {r.page_id: tuple(r)[1:] for r in jobs.archived_pages(spark, saved(pages_df(spark, PAGES), tmp_path, "pages")).collect()}
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        revisit = page_id in (1, 2)
        assert got[page_id] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None)
    assert len(got) == len(PAGES)


def test_one_page_id_with_two_payloads(spark, tmp_path):
    rows = [(1, "u", LONG), (1, "u", LONG + "other"), (2, "u", LONG), (None, "u", LONG)]
    got = jobs.archived_pages(spark, saved(pages_df(spark, rows), tmp_path, "pages")).collect()
    kinds = sorted((str(r.page_id), r.payload_bytes, r.record_type, r.refers_to) for r in got)
    size = len(LONG.encode())
    assert kinds == [("1", size, "revisit", 2), ("1", size + 5, "response", None), ("2", size, "response", None), ("None", size, "response", None)]


def test_archived_pages_of_an_empty_table(spark, tmp_path):
    assert jobs.archived_pages(spark, saved(pages_df(spark, []), tmp_path, "pages")).collect() == []


@pytest.mark.parametrize("level", [0, 6])
def test_filters_reach_the_reader_and_unwanted_payloads_stay_unread(spark, tmp_path, level):
    folder = f"file://{tmp_path}/archive"
    rows = [("urn:x:1", "response", "https://a.example/", "0" * 40, b"one" * 50_000), ("urn:x:2", "response", "http://b.example/", "1" * 40, b"two"), ("urn:x:3", "metadata", "https://a.example/3", None, b"three")]
    df = spark.createDataFrame(rows, "record_id string, record_type string, target_uri string, payload_digest string, payload binary").coalesce(1)
    warc.register_warc(spark)
    df.write.format("warc").mode("append").option("compression_level", level).save(folder)
    found = warc.read_warc(spark, folder).where("record_type = 'response' and target_uri like 'https://%'")
    assert [(r.record_id, bytes(r.payload), r.payload_digest) for r in found.collect()] == [("urn:x:1", b"one" * 50_000, "0" * 40)]
    ids = warc.read_warc(spark, folder, "record_id string").where("record_id is not null")
    assert sorted(r.record_id for r in ids.collect()) == ["urn:x:1", "urn:x:2", "urn:x:3"]

    # A reader that doesn't ask for payloads leaves most of a compressed record alone.
    (path, _), *more = warc._archives(folder)
    assert not more
    with open(path.removeprefix("file://"), "rb") as file:
        record = warc._Record(file, 0)
        record.until(b"\r\n\r\n")
        assert len(record.held) <= 2048
        length = len(warc._layout({**df.first().asDict(), "refers_to": None}, "2025-01-01T00:00:00Z"))
        assert record.end(length) == warc._Record(file, record.end(length)).start


def test_foreign_archive_and_left_over_files(spark, tmp_path):
    # Made-up record as other tools write it: lower-case names, a continued line, a plain gzip member and no HTTP headers.
    record = b"WARC/1.0\r\nwarc-type: resource\r\nwarc-record-id: <urn:x:9>\r\nwarc-target-uri:\r\n https://d.example/\r\ncontent-length: 4\r\n\r\ndata\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record) * 2)
    (tmp_path / "b.warc").write_bytes(record)
    rows = warc.read_warc(spark, str(tmp_path)).collect()
    assert [(r.record_id, r.target_uri, bytes(r.payload), r.payload_bytes) for r in rows] == [("urn:x:9", "https://d.example/", b"data", 4)] * 3
    (tmp_path / f"{warc.COMMITTED}1.json").write_text('["b.warc"]')
    assert warc.read_warc(spark, str(tmp_path)).count() == 1
    (tmp_path / "b.warc").write_bytes(record[:-8])
    with pytest.raises(Exception, match="ends within its block"):
        warc.read_warc(spark, str(tmp_path)).collect()


# --- texts with a middle to fill ----------------------------------------------------------------------------------


@pytest.mark.parametrize("text", ["", "plain", "ä" * 70_000, "a" * 70_000 + "€😀" * 40_000, "x€" * 50_000, "😀" * 100 + "b" * 66_000])
def test_character_starts(text):
    data = text.encode()
    starts = middle.CharacterStarts(data)
    assert len(starts) == len(text)
    for k in {0, len(text) // 3, len(text) // 2, max(len(text) - 1, 0), len(text)}:
        assert starts.select(k) == len(text[:k].encode())


def test_sparse_blocks_are_arrays():
    data = np.full(70_000, 0x80, np.uint8)  # made up: real characters have at most 4 bytes
    data[::30] = 0x61
    starts = middle.CharacterStarts(data.tobytes())
    assert isinstance(starts.containers[0], middle.Array)
    assert [starts.select(k) for k in (0, 1, 2184, 2185)] == [0, 30, 65520, 65550]


def middle_by_hand(doc_id, text):
    text = text or ""
    drawn = sha256(f"1:{'' if doc_id is None else doc_id}")
    h = [int(drawn[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    if not text or any(m in text for m in middle.MARKERS) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_fill_in_middle(spark):
    kinds = ["größer 😀 als\n\n", "a", None, "", "with <S> inside", "<", "ab" * 50_000, "é<P"]
    rows = [(k, kinds[k % len(kinds)]) for k in range(160)] + [(5, "again"), (5, "again"), (None, "no id")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash"))
    made = middle.fill_in_middle(df)
    got = made.withColumn("back", middle.restore_text(F.col("output"), F.col("form"))).collect()
    assert sorted((str(r.doc_id), *map(str, tuple(r)[1:6])) for r in got) == sorted((str(i), *map(str, middle_by_hand(i, t))) for i, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert sorted((str(r.doc_id), r.back) for r in got) == sorted((str(i), t or "") for i, t in rows)
    assert middle.fill_in_middle(df.limit(0)).collect() == []


# --- hash trees ---------------------------------------------------------------------------------------------------


def tree_by_hand(leaves):
    """Root of a list of hashes and, for each, the (left, right) siblings on every level."""
    paths = [[] for _ in leaves]
    nodes, owners = list(leaves), [[k] for k in range(len(leaves))]
    while len(nodes) > 1:
        up, up_owners = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for k in range(len(run)):
                for leaf in owners[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            up.append(sha256("".join(run)))
            up_owners.append([leaf for o in owners[start : start + 16] for leaf in o])
        nodes, owners = up, up_owners
    return nodes[0], paths


def documents_by_hand(rows):
    def leaf(row, text):
        doc_id, _, lang, source, n_chars = row
        values = [doc_id, source, lang, n_chars, text]
        return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[3], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_by_hand([leaf(r, r[1]) for r in groups[s]]) for s in names}
    root, tops = tree_by_hand([trees[s][0] for s in names])
    out = {}
    for s, top in zip(names, tops, strict=True):
        for row, path in zip(groups[s], trees[s][1], strict=True):
            proof = sha256("".join(a + b for a, b in path + top))
            out[row[0]] = (leaf(row, row[1]), trees[s][0], root, proof, path + top)
    return out


@pytest.mark.parametrize("sizes", [{"one": 1}, {"a": 300, "b": 17, "c": 1, None: 16, "": 2}, {f"s{k}": 1 + k % 3 for k in range(40)}])
def test_hashed_documents(spark, tmp_path, sizes):
    texts = ["Ein Text", "small", None, "", "ÄÖÜ Z"]
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            doc_id += 7
            rows.append((doc_id % 2003, texts[doc_id % 5], None if doc_id % 11 == 0 else "de", source, None if doc_id % 13 == 0 else doc_id))
    df = spark.createDataFrame(rows, DOC_DDL).withColumn("hash", F.lit("clash")).repartition(5)
    want = documents_by_hand(rows)
    got = jobs.hashed_documents(spark, saved(df, tmp_path, "documents")).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in got} == {k: v[:4] for k, v in want.items()}
    by_id = {r[0]: r for r in rows}
    for r in got:
        text = by_id[r.doc_id][1]
        altered = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and text is not None and any("A" <= c <= "Z" for c in text)
        assert r.verified is not altered and (r.folded_root == r.root) is not altered


def test_hash_tree_of_odd_rows(spark):
    rows = [(1, "x"), (1, "x"), (1, "y"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, source string").withColumn("path", F.lit("clash"))
    tree = merkle.hash_tree(df, merkle.hash_fields(F.col("doc_id"), F.col("source")))
    folded = tree.select("*", merkle.fold_path(F.col("path"), F.col("hash")).alias("folded")).collect()
    assert len(folded) == 4 and len({r.root for r in folded}) == 1 and all(r.folded == r.root for r in folded)
    assert merkle.hash_tree(df.limit(0), merkle.hash_fields(F.col("doc_id"))).collect() == []
