"""URL filter: host and path rules first, then a weighted vocabulary of words in the URL."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.text import ascii_lower
from parcelflow.sources.shipping import ship_package

# One of these words in a URL is enough to reject it.
STRICT_TERMS = (
    "porn", "porno", "xxx", "hentai", "camgirls", "escorts", "phishing", "malware", "keygen", "warez",
    "buyviagra", "childporn",
)
# These words also stand in harmless URLs; several different ones together do not. A word that is
# common in ordinary pages weighs 1, one that seldom is weighs 2.
SOFT_TERMS = {
    "ads": 1, "affiliate": 1, "banner": 1, "bonus": 1, "cheap": 1, "click": 1, "crack": 1, "dating": 1, "discount": 1,
    "free": 1, "loan": 1, "loans": 1, "pills": 1, "popup": 1, "replica": 1, "sex": 1, "track": 1, "tracker": 1, "winner": 1,
    "adserver": 2, "adult": 2, "bet": 2, "betting": 2, "casino": 2, "cialis": 2, "escort": 2, "gambling": 2, "jackpot": 2,
    "nude": 2, "nudes": 2, "payday": 2, "poker": 2, "roulette": 2, "sexy": 2, "slots": 2, "sportsbook": 2, "torrent": 2,
    "viagra": 2,
}


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with its subdomains, below a path; longer rules win over shorter ones."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Lower-case host after the first ``://``; empty without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path between the host and ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[UrlRule], value: str) -> Column:
    """Field ``value`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        own = (host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))
        found = F.when(own & F.startswith(path, F.lit(rule.path)), F.lit(getattr(rule, value))).otherwise(found)
    return found


def read_vocabulary(spark: SparkSession, path: str) -> tuple[list[str], dict[str, int]]:
    """Strict words, and soft words with their weights, from a text file that is small enough for every task.

    Each line holds a word and its weight or ``strict``, apart by white space; blank lines and lines
    that begin with ``#`` say nothing.
    """
    lines = [r.value.split() for r in spark.read.text(path).collect()]
    terms = [(line[0].lower(), line[1]) for line in lines if line and not line[0].startswith("#")]
    return [t for t, weight in terms if weight == "strict"], {t: int(w) for t, w in terms if w != "strict"}


def vocabulary_hits(strict: Sequence[str], soft: Mapping[str, int]):
    """Column function: how many distinct strict and soft words a URL holds, and what the soft ones weigh.

    Percent-escapes are decoded first, so that they neither hide a word nor touch one.
    """

    def automaton():
        import ahocorasick

        machine = ahocorasick.Automaton()
        # A strict word has no weight of its own: one is enough.
        for term, weight in {**soft, **dict.fromkeys(strict)}.items():
            machine.add_word(term, (term, weight))
        machine.make_automaton()
        return machine

    @F.pandas_udf("strict int, soft int, weight int")
    def hits(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        machine = automaton() if strict or soft else None
        for batch in urls:
            counts = []
            for url in batch:
                found = {}
                url = unquote(url).lower() if url and "%" in url else url
                for end, (term, weight) in machine.iter(url) if machine and url else ():
                    start = end - len(term) + 1
                    # A term counts as a word of its own: no letter or digit touches it.
                    if not (start and url[start - 1].isalnum()) and not url[end + 1 : end + 2].isalnum():
                        found[term] = weight
                weights = [w for w in found.values() if w is not None]
                counts.append((len(found) - len(weights), len(weights), sum(weights)))
            yield pd.DataFrame(counts, columns=["strict", "soft", "weight"])

    return hits


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Mapping[str, int] = SOFT_TERMS,
    least_weight: int = 3,
    url: str = "url",
) -> DataFrame:
    """Add host, path, rule, strict_hits, soft_hits and verdict (``allow`` or ``block``).

    The longest rule that fits decides. Without one, a URL is blocked on one strict word or on two
    or more different soft words that weigh ``least_weight`` together. A null URL, or one without ``://``, has an empty
    host and path and is allowed unless its words block it. Columns of ``pages`` with the
    added names are replaced.
    """
    ship_package(pages.sparkSession)
    added = ("host", "path", "rule", "strict_hits", "soft_hits", "verdict")
    keep = [F.col(c) for c in pages.columns if c not in added or c == url]
    seen = pages.select(
        *keep,
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
        vocabulary_hits(strict, soft)(ascii_lower(F.coalesce(F.col(url), F.lit("")))).alias("_hits"),
    )
    host, path, hits = F.col("host"), F.col("path"), F.col("_hits")
    by_words = F.when((hits.strict >= 1) | ((hits.soft >= 2) & (hits.weight >= least_weight)), "block").otherwise("allow")
    return seen.select(
        *[c for c in seen.columns if c != "_hits"],
        matching_rule(host, path, rules, "name").alias("rule"),
        hits.strict.alias("strict_hits"),
        hits.soft.alias("soft_hits"),
        F.coalesce(matching_rule(host, path, rules, "verdict"), by_words).alias("verdict"),
    )
