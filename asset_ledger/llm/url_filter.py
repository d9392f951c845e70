"""Judge URLs by pattern rules of which each URL meets only a few.

A rule is a regular expression over ``host/path``.  Every rule is filed under the
rarest literal token that its matches must contain, counted over the URLs to be
judged, or under a stem that may lie within a token.  A URL's tokens and the stems
in it fetch the rules filed under them, and only those rules' expressions run.  The rules are a list that the caller holds in memory; the URLs
are never shuffled.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
in lower case; the path runs on to ``?``, ``#`` or the end.  A null URL or one
without ``://`` has neither, meets no rule and is allowed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_ledger.llm.workers import ready_workers

TOKEN = r"[A-Za-z0-9\x80-\uffff]+"
_NO_TOKEN = TOKEN.replace("[", "[^")[:-1]
# What marks unwanted sites: whole words, stems that no harmless word contains, and
# first and second words of compounds, written together or apart.
BLOCKED = {
    "advertising": (
        "ad ads advert adverts popunder popunders popads", "adserver adservice adtrack adclick doubleclick clickbait",
        [("banner click pop popup track", "ad ads"), ("affiliate", "click clicks offer offers track")]),
    "gambling": (
        "bet bets betting bingo slots wager wagers", "casino gambling gambler poker roulette jackpot blackjack baccarat "
        "sportsbook bookmaker sportsbet", [("free live online sports", "bet bets betting bingo lottery lotto slots")]),
    "adult": (
        "anal camgirl camgirls erotic erotica fetish milf nsfw nude nudes sex sexy xxx", "porn hentai xvideo sexcam sexchat",
        [("adult", "cam cams chat content dating film films fun movie movies pics site sites toys tube video videos x"),
         ("x", "rated"), ("escort", "girls service services")]),
    "medicines": (
        "cialis levitra xanax", "viagra tramadol sildenafil",
        [("buy cheap diet discount generic online order", "drugs medication medications meds pharmacy pill pills steroids")]),
    "spam": (
        "spam spammer spammers warez", "getrichquick",
        [("link links spam", "farm farms"), ("payday quick", "loan loans"), ("earn easy fast free", "cash money"),
         ("fake replica", "bags rolex watches"), ("free", "followers giftcard giftcards iphone")]),
}


@dataclass(frozen=True)
class UrlRule:
    """A pattern with its verdict; of several that match, the highest rank wins."""

    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int
    stem: str | None = None


def site_rule(verdict: str, site: str) -> UrlRule:
    """``host/path``: the host and its subdomains, and paths that begin with the path.

    Longer rules win over shorter ones and over every word rule.
    """
    host, slash, rest = site.partition("/")
    # The last part of a path may go on in the URL, so its token is not certain.
    path_tokens = re.findall(TOKEN, re.sub(TOKEN + "$", "", rest))
    return UrlRule(site, verdict, r"(?:[^/]*\.)?" + re.escape(host + slash + rest),
                   tuple(re.findall(TOKEN, host) + path_tokens), len(site) + 1)


def word_rule(word: str) -> UrlRule:
    """Block URLs with these whole words in this order, joined as written, in any letter case."""
    return UrlRule(None, "block", f"(?:.*{_NO_TOKEN})?(?i:{re.escape(word)})(?:{_NO_TOKEN}|$)",
                   tuple(re.findall(TOKEN, word.lower())), 0)


def stem_rule(stem: str) -> UrlRule:
    """Block URLs that hold these letters anywhere, in any letter case."""
    return UrlRule(None, "block", "", (), 0, stem.lower())


def compound_rule(first: str, second: str) -> UrlRule:
    """Block URLs with both words next to each other, with one other sign or ``%20`` between them."""
    return UrlRule(None, "block", f"(?:.*{_NO_TOKEN})?(?i:{re.escape(first)}(?:{_NO_TOKEN}|%20)"
                   f"{re.escape(second)})(?:{_NO_TOKEN}|$)", (first.lower(),), 0)


def blocked_rules() -> list[UrlRule]:
    """A rule for each word, stem and compound of ``BLOCKED``."""
    rules = []
    for words, stems, compounds in BLOCKED.values():
        rules += [*map(word_rule, words.split()), *map(stem_rule, stems.split())]
        for firsts, seconds in compounds:
            for first in firsts.split():
                for second in seconds.split():
                    rules += [compound_rule(first, second), word_rule(first + second)]
    return rules


@cache
def _compiled(pattern: str) -> re.Pattern:
    """Workers compile only the expressions that their URLs need."""
    return re.compile(pattern, re.DOTALL)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``; same-named columns are replaced."""
    known = sorted({t for r in rules for t in r.tokens})
    tokens = F.array_distinct(F.regexp_extract_all(
        F.translate(F.coalesce(F.col(url), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        F.lit(f"({TOKEN})"), F.lit(1)))
    counted = (pages.select(F.explode(tokens).alias("token")).where(F.col("token").isin(known))
               .groupBy("token").count().collect())
    seen = {row["token"]: row["count"] for row in counted}
    index: dict[str, list[UrlRule]] = defaultdict(list)
    stems: dict[str, list[UrlRule]] = defaultdict(list)
    for rule in rules:
        if rule.stem is not None:
            stems[rule.stem].append(rule)
            continue
        rarest = min(rule.tokens, key=lambda t: (seen.get(t, 0), t))
        index[rarest].append(rule)
    find_tokens, parts = re.compile(TOKEN), re.compile(r"([^/?#]*)([^?#]*)")

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        out = []
        for value in urls:
            _, mark, rest = (value or "").partition("://")
            host, path = parts.match(rest).groups() if mark else ("", "")
            host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
            place, best = host + path, None
            lower = place.lower()
            for stem, filed in stems.items():
                if stem in lower:
                    best = max([*filed, *([best] if best else [])], key=lambda r: r.rank)
            for token in {*find_tokens.findall(place), *find_tokens.findall(lower)} & index.keys():
                for rule in index[token]:
                    if (best is None or rule.rank > best.rank) and _compiled(rule.pattern).match(place):
                        best = rule
            out.append((host, path, best and best.name, best.verdict if best else "allow"))
        return pd.DataFrame(out, columns=["host", "path", "rule", "verdict"])

    new = ["host", "path", "rule", "verdict"]
    ready_workers(pages.sparkSession)
    row = F.struct(*[F.col(c) for c in pages.columns]).alias("row")
    judged = pages.select(row, judge(F.col(url)).alias("judged"))
    return judged.select(*[F.col("row")[c].alias(c) for c in pages.columns if c not in new], "judged.*")
