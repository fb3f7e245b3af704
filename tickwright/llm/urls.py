"""URL filters whose rules are found through an index of literal tokens, with DataFrame operations only.

Each rule is a pattern over host and path. It is listed under the rarest of the tokens that
every matching URL must contain; a URL looks up its own tokens and runs only the patterns
listed there, so the cost of a URL does not grow with the number of rules. Tokens are looked
up without regard to case; whether case counts is up to the pattern.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.text import ascii_lower

_RULE_FIELDS = "name string, verdict string, pattern string, literal string, site boolean, length int"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` runs on host + path; ``literal`` is text with the tokens that a match must contain whole."""

    name: str
    verdict: str
    pattern: str
    literal: str
    site: bool = False

    @classmethod
    def for_site(cls, verdict: str, name: str) -> UrlRule:
        """A rule such as ``example.com/en/``: the host with its subdomains, and paths that start so."""
        return cls(name, verdict, r"^([^/]*\.)?" + re.escape(name), name, site=True)


def _word_rule(words: str, in_host: bool = False, unless_before: str = "", unless_after: str = "") -> UrlRule:
    """A rule that blocks whole words in either case, anywhere or only in the host, except after or before certain others."""
    start = r"(?i)^([^/]*[^0-9a-z/])?" if in_host else r"(?i)(^|[^0-9a-z])"
    but_after = rf"(?<!(?:{unless_after})[._-])" if unless_after else ""
    but_before = rf"(?![._-]?(?:{unless_before}))" if unless_before else ""
    return UrlRule(words, "block", f"{start}{but_after}{'[._-]'.join(words.split())}{but_before}([^0-9a-z]|$)", f"/{words}/")


#: Words that name unwanted content wherever they stand.
_ANYWHERE = """porn porno pornos pornography pornstar pornstars pornhub xxx xxxvideos hentai milf milfs nsfw camgirl camgirls sexcam sexcams
    sexchat sexvideo sexvideos sextube livesex gangbang creampie blowjob fetishcams warez keygen keygens serialz""".split()
#: Words that an article may well have in its path, but that in a host's name say what the site is for.
_IN_HOSTS = """sex sexy nude nudes erotic erotica escort escorts fetish casino casinos gambling gamble betting bet bets bookmaker bookmakers
    sportsbook poker roulette blackjack baccarat jackpot jackpots lottery lotto viagra cialis levitra kamagra xanax tramadol phentermine
    pills spam spammer spammers ads adserver adservers adserv adtrack adtracker adclick popunder popunders banners clickbait
    linkfarm torrents cracked cracks phishing malware payday""".split()
#: Words that are harmless alone; joined by a dot, a hyphen or an underscore, or written as one word.
_PHRASES = """spam farm, link farm, cheap pills, diet pills, buy viagra, buy cialis, online pharmacy, no prescription, online casino, live casino,
    casino bonus, free bets, free spins, sports betting, online poker, online slots, slot machines, free porn, free sex, live sex, sex cams,
    sex chat, sex videos, sex toys, adult cams, adult chat, adult dating, adult videos, adult movies, nude pics, hot girls, payday loans,
    payday loan, quick loans, fast cash, get rich, replica watches, fake passports, ad server, ad tracker, serial keys, cracked software"""
#: Hosts and paths that name what a training corpus does not want, for URLs without a site rule.
UNWANTED = (
    *map(_word_rule, _ANYWHERE),
    *(_word_rule(w, in_host=True, unless_after="anti|no|stop|against|non") for w in _IN_HOSTS),
    _word_rule("adult", in_host=True, unless_after="young|older", unless_before="care|education|health|learn|literacy|protection|school|services|social"),
    *(_word_rule(w) for phrase in _PHRASES.split(",") for w in (" ".join(phrase.split()), "".join(phrase.split()))),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path; both empty for null or a text without ``://``."""
    known = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(known, r"://([^/?#]*)", 1)), F.regexp_extract(known, r"://[^/?#]*([^?#]*)", 1)


def _index(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Each rule with its rarest token over the given URLs; a rule without any token is listed under the empty one."""
    tokens = F.regexp_extract_all(ascii_lower(F.col("literal")), F.lit(r"([0-9A-Za-z]+)(?=[^0-9A-Za-z])"), F.lit(1))
    listed = rules.withColumn("token", F.explode(F.when(F.size(tokens) > 0, F.array_distinct(tokens)).otherwise(F.array(F.lit("")))))
    seen = urls.select(F.explode("tokens").alias("token")).join(F.broadcast(listed.select("token").distinct()), "token", "left_semi")
    frequency = seen.groupBy("token").agg(F.count("*").alias("urls"))
    ranked = listed.join(frequency, "token", "left").groupBy(*rules.columns)
    return ranked.agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))


def filter_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    Of the site rules that fit, the longest wins and is named in ``rule``. Without one, ``rule``
    is null and any other rule that fits gives the verdict, ``block`` before ``allow``; if none
    fits the page is allowed. Equal host and path are judged once. Columns of these names are
    replaced. ``rules`` is a list held by the caller, so its size is known and it is broadcast.
    """
    host, path = url_parts(F.col(url))
    split = pages.withColumn("__host", host).withColumn("path", path).withColumn("host", F.col("__host")).drop("__host", "rule", "verdict")
    places = split.select("host", "path").distinct()
    address = F.concat("host", "path")
    tokens = F.array_distinct(F.concat(F.regexp_extract_all(ascii_lower(address), F.lit("([0-9A-Za-z]+)"), F.lit(1)), F.array(F.lit(""))))
    addresses = places.select("host", "path", address.alias("address"), tokens.alias("tokens"))
    rows = [(r.name, r.verdict, r.pattern, r.literal, r.site, len(r.name)) for r in rules]
    index = _index(pages.sparkSession.createDataFrame(rows, _RULE_FIELDS), addresses)
    fits = (
        addresses.withColumn("token", F.explode("tokens"))
        .join(F.broadcast(index), "token")
        .where(F.expr("address rlike pattern"))
        .groupBy("host", "path")
        .agg(F.max(F.struct("site", F.when(F.col("site"), F.col("length")).otherwise(0).alias("length"), "verdict", "name")).alias("best"))
    )
    return split.join(fits, ["host", "path"], "left").withColumns(
        {"rule": F.when(F.col("best.site"), F.col("best.name")), "verdict": F.coalesce("best.verdict", F.lit("allow"))}
    ).drop("best")
