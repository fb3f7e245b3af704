"""Search for passwords, access keys and other secrets in texts, with DataFrame operations only.

Three patterns find secrets of a known form. What they find also labels training samples:
their values are random strings, the other long tokens of the same texts are ordinary
identifiers. A Markov model of the characters of each kind is trained on them, and tokens
of unknown form count as secrets when they are far likelier under the first model.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group that holds the value, and its least length.
KNOWN_FORMS = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 16),
    ("hex", r"([0-9a-f]+)", 1, 32),
)
#: The same forms for a quick test whether a text holds any at all.
_QUICK = {"access": r"AKIA[A-Z0-9]{12}", "hex": r"[0-9a-f]{32}"}
#: Tokens that the character models judge: 16 characters or more with a digit among them.
TOKEN_PATTERN = r"((?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,})"
#: Characters that the models tell apart; capitals count as small letters, so that a token of either is judged by all samples.
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyz+/_-"
_SPANS = "array<struct<start:int,end:int,value:string>>"
#: Long lists are worked through in blocks of this many items, as every step copies the block so far.
_BLOCK = 256
_FAR = 2**31 - 1


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, combine: Callable[[Column, Column], Column], first: int = 0) -> Column:
    """For each whole number of an array, what ``combine`` makes of ``first`` and all numbers up to it."""
    nothing = F.array().cast("array<int>")

    def add(state: Column, value: Column) -> Column:
        now = combine(state["now"], value)
        return F.struct(now.alias("now"), F.concat(state["block"], F.array(now)).alias("block"))

    def over_blocks(numbers: Column) -> Column:
        def block(state: Column, at: Column) -> Column:
            start = F.struct(state["now"].alias("now"), nothing.alias("block"))
            return F.aggregate(
                F.slice(numbers, at, _BLOCK), start, add, lambda s: F.struct(s["now"].alias("now"), F.concat(state["blocks"], F.array(s["block"])).alias("blocks"))
            )

        start = F.struct(F.lit(first).alias("now"), F.array().cast("array<array<int>>").alias("blocks"))
        return F.aggregate(F.sequence(F.lit(1), F.size(numbers), F.lit(_BLOCK)), start, block, lambda s: F.flatten(s["blocks"]))

    return bound(values, lambda v: F.when(F.size(v) > 0, over_blocks(v)).otherwise(nothing))


def find_spans(text: Column, pattern: str, group: int, least: int, quick: str | None = None) -> Column:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters: start and end in code points, and the group.

    Matches are taken leftmost first and do not overlap; short ones are dropped afterwards.
    The text between matches gives their positions.
    """
    whole, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))

    def located(part: Column, end: Column) -> Column:
        return F.struct((end - F.char_length(part["whole"])).alias("start"), end.alias("end"), part["value"].alias("value"))

    def located_all(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.char_length(p["gap"]) + F.coalesce(F.char_length(p["whole"]), F.lit(0)))
        return F.zip_with(parts, running(lengths, lambda at, n: at + n), located)

    nothing = F.array().cast(_SPANS)
    spans = F.filter(bound(parts, located_all), lambda s: F.coalesce(F.char_length(s["value"]), F.lit(0)) >= least)
    return F.when(text.rlike(quick or pattern), spans).otherwise(nothing)


def known_secrets(text: Column) -> dict[str, Column]:
    """Spans of each known form."""
    return {kind: find_spans(text, pattern, group, least, _QUICK.get(kind)) for kind, pattern, group, least in KNOWN_FORMS}


def _pairs(token: Column) -> Column:
    """All pairs of neighbouring characters, capitals as small letters."""
    return bound(
        F.split(F.lower(token), ""),
        lambda c: F.zip_with(F.slice(c, 1, F.greatest(F.size(c) - 1, F.lit(0))), F.slice(c, 2, F.size(c)), lambda a, b: F.concat(a, b)),
    )


def train_character_models(docs: DataFrame, text: str = "text") -> list[float]:
    """For each pair of characters, how much likelier it is in random strings than in identifiers (log ratio).

    Learns from every text with a secret of known form. Pairs are counted over all of them, so
    the result has one number per pair whatever the size of the table. Without any such text
    all ratios are zero, and no token is ever called a secret.
    """
    known = known_secrets(F.col("text"))
    any_known = F.size(F.concat(*known.values())) > 0
    sample = docs.select(F.col(text).alias("text")).where(F.col("text").isNotNull()).where(any_known)
    random = F.transform(F.concat(*known.values()), lambda s: s["value"])
    words = F.regexp_extract_all("text", F.lit(r"([A-Za-z0-9+/_-]{8,})"), F.lit(1))
    labelled = sample.select(F.array_distinct(random).alias("random"), words.alias("words")).select(
        F.explode(
            F.concat(
                F.transform("random", lambda v: F.struct(v.alias("token"), F.lit(True).alias("random"))),
                F.transform(
                    F.filter("words", lambda w: ~F.exists("random", lambda v: F.contains(v, w))),
                    lambda w: F.struct(w.alias("token"), F.lit(False).alias("random")),
                ),
            )
        ).alias("x")
    )
    pairs = labelled.select("x.random", F.explode(_pairs(F.col("x.token"))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect() if all(c in ALPHABET for c in r["pair"])}
    firsts: dict[tuple[bool, str], int] = {}
    for (kind, pair), n in counts.items():
        firsts[kind, pair[0]] = firsts.get((kind, pair[0]), 0) + n
    if not {kind for kind, _ in counts} >= {True, False}:
        return [0.0] * len(ALPHABET) ** 2

    def log_rate(kind: bool, a: str, b: str) -> float:
        return math.log((counts.get((kind, a + b), 0) + 0.5) / (firsts.get((kind, a), 0) + 0.5 * len(ALPHABET)))

    return [log_rate(True, a, b) - log_rate(False, a, b) for a in ALPHABET for b in ALPHABET]


def likeness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's character pairs: above zero it looks random, below like an identifier."""
    table, letters = F.array(*map(F.lit, ratios)), F.lit(ALPHABET)

    def add(total: Column, pair: Column) -> Column:
        a, b = F.instr(letters, F.left(pair, F.lit(1))), F.instr(letters, F.right(pair, F.lit(1)))
        return total + F.element_at(table, (a - 1) * len(ALPHABET) + b)

    return F.aggregate(_pairs(token), F.lit(0.0), add) / (F.char_length(token) - 1)


def _apart(tokens: Column, known: Column) -> Column:
    """The spans of ``tokens`` that touch none of ``known``."""

    def sides(spans: Column) -> Column:
        reached = running(F.transform(spans, lambda s: F.when(s["known"], s["end"]).otherwise(0)), F.greatest)
        ahead = running(F.transform(F.reverse(spans), lambda s: F.when(s["known"], s["start"]).otherwise(_FAR)), F.least, _FAR)
        return F.arrays_zip(spans.alias("span"), reached.alias("reached"), F.reverse(ahead).alias("ahead"))

    def marked(spans: Column, is_known: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(is_known).alias("known"), s["value"].alias("value")))

    together = bound(F.array_sort(F.concat(marked(known, True), marked(tokens, False))), sides)
    free = F.filter(together, lambda s: ~s["span"]["known"] & (s["reached"] <= s["span"]["start"]) & (s["ahead"] >= s["span"]["end"]))
    free = F.transform(free, lambda s: F.struct(*[s["span"][c].alias(c) for c in ("start", "end", "value")]))
    return F.when((F.size(known) == 0) | (F.size(tokens) == 0), tokens).otherwise(free)


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text", least_ratio: float = 0.5) -> DataFrame:
    """Add ``secrets``: every span found in the whole text, as (start, end, kind, value), in order of start.

    Known forms come first and always stay; a token of unknown form is added as kind ``random``
    if its mean log ratio reaches ``least_ratio`` and it touches no span of a known form. A
    null or empty text has none. A column named ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    known = known_secrets(body)
    order = {kind: k for k, kind in enumerate([*known, "random"])}

    def tagged(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order[kind]).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")))

    held = docs.withColumn("__known", F.concat(*(tagged(s, kind) for kind, s in known.items())))
    held = held.withColumn("__tokens", find_spans(body, TOKEN_PATTERN, 1, 16))
    free = F.filter(_apart(F.col("__tokens"), F.col("__known")), lambda t: likeness(t["value"], ratios) >= least_ratio)
    found = F.array_sort(F.concat("__known", tagged(free, "random")))
    return held.withColumn("secrets", found).drop("__known", "__tokens")


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span listed in ``secrets`` by ``<kind>`` and drop the list; other texts stay as they are.

    Where spans overlap, the first of them is masked and the rest of the others goes with it.
    """
    body = F.col(text)

    def pieces(spans: Column) -> Column:
        """The text before each span and its mark. Texts are cut block by block, as a cut takes longer the further in it lies."""

        def block(at: Column) -> Column:
            some = F.slice(spans, at, _BLOCK)
            origin = F.element_at(spans, at)["from"]
            part = F.substr(body, origin + 1, F.element_at(some, -1)["start"] - origin)
            return bound(part, lambda p: F.transform(some, lambda s: F.concat(F.substr(p, s["from"] - origin + 1, F.greatest(s["start"] - s["from"], F.lit(0))), s["mark"])))

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(1), F.size(spans), F.lit(_BLOCK)), block)), "")

    def masked(ends: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), ends)
        spans = F.zip_with("secrets", F.slice(before, 1, F.size(ends)), lambda s, at: F.struct(
            at.alias("from"), s["start"].alias("start"), F.when(s["start"] >= at, F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("").alias("mark")
        ))
        return F.concat(bound(spans, pieces), F.substr(body, F.element_at(ends, -1) + 1, F.char_length(body)))

    ends = running(F.transform("secrets", lambda s: s["end"]), F.greatest)
    return docs.withColumn(text, F.when(F.size("secrets") > 0, bound(ends, masked)).otherwise(body)).drop("secrets")
