"""The vocabulary's automaton against a plain search, and its verdicts on URLs that it was not made from.

All URLs are made up for the tests.
"""

from __future__ import annotations

import random
import re

from cinestat.llm import urls

GOOD = """
https://farm.example.org/eggs/free-range  https://news.example.org/2021/sussex-council-vote  https://shop.example.org/track/order
https://docs.example.org/ads-api/reference  https://essex.example.org/adult-education  https://music.example.org/free-track
https://example.org/win-loss-record  https://bank.example.org/loan-rates  https://poetry.example.org/anthology/analysis
https://chess.example.org/openings/alphabet  https://museum.example.org/replica-of-a-ship  https://example.org/scunthorpe/history
https://health.example.org/pharmacy-hours  https://math.example.org/roulette-curves  https://example.org/serial-ports
""".split()
BAD = """
https://best-casino.example.org/  https://example.org/xxx/videos  https://example.org/free-sex-cams  https://buy-viagra.example.org/now
https://payday-loans.example.org/apply  https://example.org/poker?bonus=100  https://example.org/photoshop-keygen  https://porn.example.org/
https://example.org/cheap-pills/online  https://example.org/slots/jackpot  https://online-blackjack.example.org/play  https://example.org/nude-webcam
""".split()


def verdicts(spark, found: list[str], **vocabulary) -> list[str]:
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(found)], "page_id bigint, url string, rule string")
    return [r.verdict for r in urls.judge_urls(rows, **vocabulary).orderBy("page_id").collect()]


def test_few_false_and_missed_blocks(spark):
    assert verdicts(spark, GOOD).count("block") == 0
    # One soft term alone does not block.
    assert [u for u, v in zip(BAD, verdicts(spark, BAD)) if v == "allow"] == ["https://online-blackjack.example.org/play"]


def test_terms_are_found_as_by_a_plain_search(spark):
    rng = random.Random(7)
    strict, soft = ("ab", "a-b", "bab"), {"a": 1, "b": 1, "ba": 2, "aa": 1}
    found = ["http://x.org/" + "".join(rng.choice("aB-/.1é") for _ in range(rng.randint(0, 12))) for _ in range(400)]

    def plain(url: str) -> str:
        holds = lambda term: re.search(rf"(?<![^\W_]){re.escape(term)}(?![^\W_])", url.lower())
        return "block" if any(map(holds, strict)) or sum(w for t, w in soft.items() if holds(t)) >= 3 else "allow"

    assert verdicts(spark, found, strict=strict, soft=soft, limit=3) == list(map(plain, found))
