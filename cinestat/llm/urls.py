"""URL filtering: site rules first, then a weighted vocabulary of unwanted terms.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over the URL. A term
counts only between characters that are not letters or digits. One strict term rejects a URL;
soft terms reject it once the weights of the distinct ones reach a threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.sources import read_table

# (host and path, verdict). A rule covers its host and all subdomains below the path.
SITE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

# Words that hardly occur in the URLs of other pages.
STRICT_TERMS = (
    "bukkake", "camgirls", "casino", "cialis", "escorts", "hentai", "keygen", "milf", "porn", "porno", "pornhub", "sportsbook",
    "viagra", "warez", "xhamster", "xnxx", "xvideos", "xxx",
)

# Words of adult, gambling, drug, loan and piracy sites that other pages use too.
SOFT_TERMS = {
    "adult": 1, "bet": 1, "bets": 1, "betting": 1, "blackjack": 1, "bonus": 1, "cams": 1, "cheap": 1, "crack": 1, "dating": 1,
    "erotic": 1, "escort": 1, "free": 1, "hookup": 1, "jackpot": 1, "loan": 1, "loans": 1, "lottery": 1, "nude": 1, "nudes": 1,
    "payday": 1, "pharmacy": 1, "pills": 1, "poker": 1, "replica": 1, "roulette": 1, "serial": 1, "sex": 1, "sexy": 1, "slots": 1,
    "spam": 1, "torrent": 1, "webcam": 1,
}
SOFT_LIMIT = 2


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=SITE_RULES) -> Column:
    """The longest rule that covers ``host`` and ``path``; NULL without one."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        site, slash, below = rule.partition("/")
        covers = F.concat(F.lit("."), host).endswith("." + site) & path.startswith(slash + below)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def unwanted_terms(strict=STRICT_TERMS, soft=SOFT_TERMS, limit=SOFT_LIMIT):
    """A function of a URL column: whether its terms reject it. NULL counts as empty."""

    @F.pandas_udf("boolean")
    def rejected(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = ahocorasick.Automaton()
        for term in {*strict, *soft}:
            vocabulary.add_word(term, (term, limit if term in strict else soft[term]))
        vocabulary.make_automaton()

        def judge(url: str | None) -> bool:
            if not url:
                return False
            url, weights = url.lower(), {}
            for last, (term, weight) in vocabulary.iter(url):
                first = last - len(term) + 1
                if not url[max(0, first - 1) : first].isalnum() and not url[last + 1 : last + 2].isalnum():
                    weights[term] = weight
            return sum(weights.values()) >= limit

        for urls in batches:
            yield urls.map(judge).astype(bool)

    return rejected


def judge_urls(pages: DataFrame, strict=STRICT_TERMS, soft=SOFT_TERMS, limit: int = SOFT_LIMIT) -> DataFrame:
    """Verdict on every row of ``pages``: the longest site rule's, else the vocabulary's.

    The vocabulary is the ``strict`` terms, and the ``soft`` ones with their weights and ``limit``; all in lower
    case. ``host`` and ``path`` are empty for a NULL ``url`` or one without ``://``; such a URL is allowed
    unless its terms reject it. Repeated rows are judged one by one; an empty table gives no rows. Only
    ``page_id`` and ``url`` are read.
    """
    verdicts = dict(SITE_RULES)
    by_rule = F.lit(None).cast("string")
    for rule, verdict in verdicts.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), unwanted_terms(strict, soft, limit)(F.col("url").cast("string")).alias("unwanted"))
    by_terms = F.when(F.col("unwanted"), F.lit("block")).otherwise(F.lit("allow"))
    return (
        judged.withColumn("rule", matching_rule(F.col("host"), F.col("path")))
        .select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_terms).alias("verdict"))
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page of ``data_dir``."""
    return judge_urls(read_table(spark, data_dir, "pages"))
