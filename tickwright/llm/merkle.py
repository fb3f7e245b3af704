"""A hash tree over a data set: one root that changes with any row, and for each row a short proof that leads to it.

Rows are the leaves of one tree per group (such as a source); the roots of these trees are the leaves of a top tree.
A parent is the hash of its up to ``fanout`` children. Each level is one aggregation: conditional aggregates spread the
children of a parent over slot columns. Joined, the columns give the parent's hash; without a child's own column, they
give its siblings. The way down from the root then collects the siblings of each leaf, level by level.

Trees are cut by position, so a group with a third of all rows is dealt over as many tasks as any others. Every level
is a stored table, so that a lost executor costs no more than the level in hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.session import fresh_path

FANOUT = 16
#: Neighbours in a tree look up its size together, 2 to this power at a time.
_NEIGHBOURS = 6


def hash_text(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of ``parts``, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def hash_fields(*values: Column) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return hash_text(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos``, the place of each leaf in its tree, and ``n``, the number of leaves of the tree.

    Leaves are sorted over all tasks and numbered there. Each stretch of a tree in one task then learns how many leaves
    come before it. No task sees more of a tree than its own stretch.
    """
    spread = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = _stored(spread.withColumn("id", F.monotonically_increasing_id()), "ordered-leaves")
    stretches = numbered.groupBy("tree", F.shiftrightunsigned("id", 33).alias("task")).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = stretches.select("tree", "first", "size", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    near = F.sequence(F.shiftright("first", _NEIGHBOURS), F.shiftright(F.col("first") + F.col("size") - 1, _NEIGHBOURS))
    shifts = shifts.select("tree", "shift", "n", F.explode(near).alias("near"))
    found = numbered.withColumn("near", F.shiftright("id", _NEIGHBOURS)).join(shifts, ["tree", "near"])
    return found.select("tree", "n", (F.col("id") + F.col("shift")).alias("pos"), "leaf")


def _slots(fanout: int) -> list[Column]:
    return [F.col(f"s{k}") for k in range(fanout)]


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row per parent, with a column for each child's place. The only node of a tree has no parent and moves up as it is."""
    children = [F.max(F.when(F.pmod("pos", F.lit(fanout)) == k, F.col("leaf"))).alias(f"s{k}") for k in range(fanout)]
    parents = nodes.groupBy("tree", F.floor(F.col("pos") / fanout).alias("parent"), "n").agg(*children)
    joined = hash_text(*[F.coalesce(s["hash"], F.lit("")) for s in _slots(fanout)])
    return parents.withColumn("hash", F.when(F.col("n") == 1, F.col("s0.hash")).otherwise(joined))


def _levels(leaves: DataFrame, order: list[str], fanout: int) -> list[DataFrame]:
    """The parents of the leaves, their parents, and so on up to one row per tree."""
    nodes = _placed(leaves, order)
    levels = []
    while True:
        levels.append(_stored(_parents(nodes, fanout), "tree-level"))
        largest = levels[-1].agg(F.max("n")).first()[0] or 0
        if largest <= fanout:
            return levels
        up = F.ceil(F.col("n") / fanout)
        nodes = levels[-1].select("tree", up.alias("n"), F.col("parent").alias("pos"), F.struct("hash").alias("leaf"))


def _with_siblings(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Leaves with ``path``, the hashes to the left and right on each level, lowest first; ``tops`` has one row per tree."""
    found = tops.withColumn("parent", F.lit(0).cast("long"))
    kept = [c for c in tops.columns if c not in ("tree", "path")]
    slots = _slots(fanout)
    for level in reversed(levels):
        rows = level.drop("hash").join(found.drop("leaf"), ["tree", "parent"])
        hashes = [F.coalesce(s["hash"], F.lit("")) for s in slots]
        children = [
            F.struct(F.lit(k).alias("slot"), s.alias("leaf"), F.concat(F.lit(""), *hashes[:k]).alias("left"), F.concat(F.lit(""), *hashes[k + 1 :]).alias("right"))
            for k, s in enumerate(slots)
        ]
        rows = rows.select("tree", "parent", "n", "path", *kept, F.explode(F.filter(F.array(*children), lambda c: c["leaf"].isNotNull())).alias("child"))
        path = F.when(F.col("n") == 1, F.col("path")).otherwise(F.concat(F.array(F.struct("child.left", "child.right")), F.col("path")))
        place = F.col("parent") * fanout + F.col("child.slot")
        found = rows.select("tree", place.alias("parent"), path.alias("path"), *kept, F.col("child.leaf").alias("leaf"))
    return found


def hash_tree(rows: DataFrame, leaf_hash: Column, *, tree: str = "source", order: str = "doc_id", keep: dict[str, Column] | None = None, fanout: int = FANOUT) -> DataFrame:
    """Hash tree over all ``rows``: one tree per value of ``tree``, ordered by ``order``, then by hash, under a common root.

    Returns for each row ``order``, hash, subroot (of its own tree), root, path and the columns of ``keep``. Pass ``path``
    to :func:`fold_path` or :func:`path_hash`. Nulls form a tree of their own, which comes first; rows with a null ``order``
    come first in theirs. A repeated row is a leaf of its own. An empty table gives no rows. Other columns are ignored.
    """
    leaf = F.struct(leaf_hash.alias("hash"), F.col(order).alias("key"), *[c.alias(name) for name, c in (keep or {}).items()])
    # "-" sorts before "=", so nulls come first and differ from every text.
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("-"))
    leaves = _stored(rows.select(named.alias("tree"), leaf.alias("leaf")), "leaves")
    levels = _levels(leaves, ["leaf.key", "leaf.hash"], fanout)

    subroots = levels[-1].select(F.lit("").alias("tree"), F.struct("hash", F.col("tree").alias("name")).alias("leaf"))
    top_levels = _levels(subroots, ["leaf.name"], fanout)
    no_siblings = F.array().cast("array<struct<left:string,right:string>>")
    tops = top_levels[-1].select("tree", F.col("hash").alias("root"), no_siblings.alias("path"))
    tops = _with_siblings(top_levels, tops, fanout).select(F.col("leaf.name").alias("tree"), F.col("leaf.hash").alias("subroot"), "root", "path")
    found = _with_siblings(levels, tops, fanout)
    return found.select(F.col("leaf.key").alias(order), F.col("leaf.hash").alias("hash"), "subroot", "root", "path", *[F.col(f"leaf.{name}").alias(name) for name in keep or {}])


def fold_path(path: Column, leaf_hash: Column) -> Column:
    """The root that follows from a row's hash and its siblings. It differs from the true root if the row has changed."""
    return F.aggregate(path, leaf_hash, lambda h, level: hash_text(level["left"], h, level["right"]))


def path_hash(path: Column) -> Column:
    """One hash for all siblings on the way to the root."""
    sides: Column = F.transform(path, lambda level: F.concat(level["left"], level["right"]))
    return hash_text(F.array_join(sides, ""))
