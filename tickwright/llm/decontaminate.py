"""Find benchmark passages in training texts by winnowing, with DataFrame operations only.

Of every few consecutive k-gram hashes of a text the smallest is kept as a fingerprint. Two
texts that share a run of ``window`` words keep at least one fingerprint in common, so a
join on fingerprints misses nothing; the texts it pairs are then compared word by word, and
each hit extends over all windows that the two share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwright.llm.text import ascii_lower

_GRAM = 5


def normal_words(text: Column) -> Column:
    """Words of letters, digits and characters beyond ASCII, with A-Z in lower case; none for null."""
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def fingerprints(words: Column, window: int = 10) -> Column:
    """The distinct smallest 5-gram hashes of all runs of ``window`` words; none for a shorter text."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - _GRAM + 1), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(-1, _GRAM - 1))))
    per_window = window - _GRAM + 1

    def smallest(grams: Column) -> Column:
        # One pass keeps the running window in the state instead of slicing the array at every word.
        return F.transform(F.sequence(F.lit(0), F.size(grams) - per_window), lambda i: F.least(*(F.get(grams, i + k) for k in range(per_window))))

    kept = F.array_distinct(F.flatten(F.transform(F.array(hashes), smallest)))
    return F.when(F.size(words) >= window, kept).otherwise(F.array().cast("array<bigint>"))


def _runs(texts: DataFrame, length: Column) -> DataFrame:
    """One row per run of ``length`` words with its place; the run's words are joined by a space."""
    starts = F.when(F.size("words") >= length, F.sequence(F.lit(1), F.size("words") - length + 1)).otherwise(F.array().cast("array<int>"))
    return texts.withColumn("at", F.explode(starts)).withColumn("run", F.array_join(F.slice("words", F.col("at"), length), " ")).drop("words")


def _small_enough(table: DataFrame, most_rows: int) -> bool:
    return table.limit(most_rows + 1).count() <= most_rows


def find_contamination(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
    window: int = 10, broadcast_rows: int = 200_000,
) -> DataFrame:
    """For each document with benchmark passages: ``n_hit`` words inside them and the sorted ``items`` they are from.

    A passage is ``window`` consecutive words of an item, or a whole item that is shorter.
    Items without words match nothing; repeated items are all listed, as strings. The items'
    side is broadcast only if its rows, which are counted first, number at most
    ``broadcast_rows``; otherwise both sides are shuffled.
    """
    train = docs.select(F.col(doc_id).alias("doc"), normal_words(F.col(text)).alias("words"))
    test = items.select(F.col(item_id).cast("string").alias("item"), normal_words(F.col(text)).alias("words")).where(F.size("words") > 0)
    passages = _runs(test, F.least(F.size("words"), F.lit(window))).select("item", "run", (F.size(F.split("run", " "))).alias("length")).distinct()
    small = _small_enough(passages, broadcast_rows)

    def sent(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    marks = test.select(F.explode(fingerprints(F.col("words"), window)).alias("mark")).distinct()
    suspects = train.select("doc", F.explode(fingerprints(F.col("words"), window)).alias("mark")).join(sent(marks), "mark", "left_semi").select("doc")
    # Items shorter than a window have no fingerprint; the few lengths they have are looked up as whole runs.
    short = sorted(r["length"] for r in passages.select("length").where(F.col("length") < window).distinct().collect())
    for n in short:
        whole = passages.where(F.col("length") == n).select("run").distinct()
        suspects = suspects.union(_runs(train, F.lit(n)).join(sent(whole), "run", "left_semi").select("doc"))
    suspects = suspects.distinct()
    close = docs.join(suspects, docs[doc_id] == suspects["doc"], "left_semi")
    words = close.select(F.col(doc_id).alias("doc"), normal_words(F.col(text)).alias("words"))
    runs = None
    for n in [*short, window]:
        part = _runs(words, F.lit(n)).withColumn("end", F.col("at") + n)
        runs = part if runs is None else runs.union(part)
    hits = runs.join(sent(passages), "run")
    before = F.max("end").over(Window.partitionBy("doc").orderBy("at", "end").rowsBetween(Window.unboundedPreceding, -1))
    spans = hits.groupBy("doc", "at").agg(F.max("end").alias("end"))
    length = spans.withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("at", F.coalesce(before, F.lit(0)))))
    sizes = length.groupBy("doc").agg(F.sum("new").alias("n_hit"))
    named = hits.groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return sizes.join(named, "doc").withColumnRenamed("doc", doc_id)
