"""Documents that are near copies of each other, by an exact Jaccard join on word 5-grams.

Two sets can only be similar enough if their rarest members overlap, so each set is listed
under a prefix of these. Sets with the same size and prefix form a group, which is listed
once. Group pairs that could still be similar are expanded, and their members are compared.
Three things keep the work in proportion to the table:

- Equal sets count once.
- Most documents are unlike all others: too many of their shingles occur nowhere else. A
  part of the shingles, chosen by hash, proves that for nearly all of them.
- In a large family of copies, every set is first compared with the purest member of its
  lists. Groups that this already connects are not paired any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.graph import connected_components
from tickwright.llm.text import WordHashes, as_bytes, in_pieces, run_hashes
from tickwright.session import checkpoint_root

SHINGLE_WORDS = 5
#: Part of all shingles that the first test looks at. It settles most sets if it exceeds the part that similar sets may differ in.
_TESTED_PART = 0.27


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of 5 words, with A-Z in lower case; a shorter text is one run."""
    words = text.lower().split()
    return np.unique(run_hashes(hashes.of(words), min(SHINGLE_WORDS, len(words)))) if words else np.empty(0, np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def shingle_summary(text: Column) -> Column:
    """Set size, a digest of the set, and the hashes in the tested part."""
    limit = np.uint64(int(_TESTED_PART * 2**64))

    @F.arrow_udf("n long, digest binary, tested array<long>")
    def summary(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in in_pieces(batches):
            sizes, digests, tested = [], [], []
            for t in as_bytes(texts):
                found = shingles(t, hashes)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                tested.append(found[: np.searchsorted(found, limit)].copy())
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(tested)], names=["n", "digest", "tested"])

    return summary(text)


def _tested_shingles(summaries: DataFrame) -> DataFrame:
    """``set`` and ``shingle`` for every hash in the tested parts.

    For a plain ``explode``, Spark first filters out rows with empty arrays, and works out all summaries twice for that.
    """
    return summaries.select(F.xxhash64("digest").alias("set"), F.explode_outer("tested").alias("shingle")).where("shingle is not null")


def shingle_set(text: Column) -> Column:
    @F.arrow_udf("array<long>")
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in in_pieces(batches):
            yield _lists([shingles(t, hashes) for t in as_bytes(texts)])

    return whole(text)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough."""
    left = sets.select(F.col("doc").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("set_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("n").alias("n_b"), F.col("shared").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _possible(n: str, alone: str, other_n: str, other_alone: str, percent: int) -> Column:
    """Whether two sets could be similar enough, given their sizes and how many members are in no other set."""
    most = F.least(F.col(n) - F.col(alone), F.col(other_n) - F.col(other_alone))
    return 100 * most >= percent * (F.col(n) + F.col(other_n) - most)


def near_copy_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80, broadcast_ids: int = 1_000_000) -> DataFrame:
    """For each row its id, ``n_shingles`` and ``component_id``: the smallest id that links lead to, its own included.

    Two documents are linked when their sets have at least ``percent`` % of their union in
    common. Null and empty texts have no shingles and no links. Rows of one id
    are one document. Other columns are ignored. Sets are compared by 64-bit hashes. The ids
    whose texts are read again are broadcast if they number at most ``broadcast_ids``.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    summaries = texts.select("doc", shingle_summary(F.col("text")).alias("s")).select("doc", "s.*")
    rows = summaries.select("doc", "n", "digest").checkpoint()

    # Members of n that a similar set may lack, and the sets that have no more of them than that.
    may_lack = F.floor(F.col("n") * (100 - percent) / 100)
    # The tested shingles are worked out anew here, which takes less than storing them would.
    owned = _tested_shingles(summaries)
    alone = owned.groupBy("shingle").agg(F.min("set").alias("set"), F.max("set").alias("last")).where("set = last").groupBy("set").agg(F.count("*").alias("alone"))
    first = rows.where("n > 0").groupBy("digest").agg(F.min("doc").alias("doc"), F.first("n").alias("n")).checkpoint()
    open_sets = first.join(alone, F.xxhash64("digest") == F.col("set"), "left").where(F.coalesce("alone", F.lit(0)) <= may_lack).select("doc").checkpoint()
    open_sets = F.broadcast(open_sets) if open_sets.count() <= broadcast_ids else open_sets
    sets = texts.join(open_sets, "doc", "left_semi").dropDuplicates(["doc"]).select("doc", shingle_set(F.col("text")).alias("all")).checkpoint()

    # Shingles in order of frequency; those of a single set come first in it but lead nowhere.
    members = sets.select("doc", F.size("all").alias("n"), F.explode("all").alias("shingle"))
    common = members.groupBy("shingle").agg(F.count("*").alias("docs")).where("docs > 1")
    ordered = members.join(common, "shingle").groupBy("doc", "n").agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("shared"))
    ordered = ordered.select("doc", "n", (F.col("n") - F.size("shared")).alias("alone"), F.col("shared.shingle").alias("shared")).where(F.col("alone") <= may_lack)
    prefix = F.slice("shared", F.lit(1), (may_lack + 1 - F.col("alone")).cast("int"))
    listed = ordered.withColumn("prefix", prefix).withColumn("grp", F.xxhash64("n", "alone", "prefix")).checkpoint()
    members = listed.select("grp", "doc")

    # First links: each set with the purest set of every list that its group is in, and with its group's first.
    purity = F.struct((F.col("alone") / F.col("n")).alias("part"), F.col("doc").alias("hub"), F.col("n").alias("hub_n"), F.col("alone").alias("hub_alone"))
    groups = listed.groupBy("grp", "n", "alone", "prefix").agg(F.min(purity).alias("purest"))
    postings = groups.select("grp", "n", "alone", "purest", F.explode("prefix").alias("shingle"))
    hubs = postings.groupBy("shingle").agg(F.min("purest").alias("best"))
    to_hub = postings.drop("purest").join(hubs, "shingle").where(_possible("n", "alone", "best.hub_n", "best.hub_alone", percent)).select("grp", F.col("best.hub").alias("b"))
    to_hub = to_hub.union(groups.select("grp", "purest.hub")).distinct()
    pairs = members.join(to_hub, "grp").where("doc != b").select(F.col("doc").alias("a"), "b")
    near = _linked(pairs, listed, percent).checkpoint()

    # Then all groups that are not connected yet and whose sizes still allow enough in common. The first
    # member that two sets share has none before it in common, so ``before`` counts these with those alone.
    joined = connected_components(near)
    split = listed.join(joined, listed["doc"] == joined["node"], "left").withColumn("part", F.coalesce("component", "doc"))
    split = split.select("doc", "n", "alone", "prefix", "part", F.xxhash64("grp", "part").alias("grp")).checkpoint()
    lists = split.dropDuplicates(["grp"]).select("grp", "n", "alone", "part", F.posexplode("prefix").alias("place", "shingle"))
    lists = lists.select("grp", "n", "part", "shingle", (F.col("alone") + F.col("place")).alias("before"))
    x, y = lists.alias("x"), lists.alias("y")
    possible = (F.col("x.part") < F.col("y.part")) & _possible("x.n", "x.before", "y.n", "y.before", percent)
    grouped = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & possible).select(F.col("x.grp").alias("g"), F.col("y.grp").alias("h")).distinct()
    members = split.select(F.col("grp").alias("g"), F.col("doc").alias("a"))
    others = split.select(F.col("grp").alias("h"), F.col("doc").alias("b"))
    far = _linked(grouped.join(members, "g").join(others, "h").select("a", "b"), listed, percent)

    classes = connected_components(near.union(far))
    named = first.join(classes, first["doc"] == classes["node"], "left").select("digest", F.coalesce("component", "doc").alias("component_id"))
    result = rows.select("doc", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(named, "digest", "left")
    return result.select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))
