"""The character models of the URL filter, on made-up addresses and against a plain computation."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from idlescope.llm import url_filter
from idlescope.llm.url_filter import Rule

RULES = (Rule("good.test", "/", "allow"), Rule("bad.test", "/", "block"), Rule("bad.test", "/help/", "allow"))


@pytest.fixture(scope="module")
def judged(spark):
    kind, harmful = ("garden", "recipes", "history", "weather"), ("casino", "jackpot", "betting", "roulette")
    urls = [f"https://{host}/p{i % 7}/{word}-{i}?id={i}" for i in range(60)
            for host, words in (("good.test", kind), ("bad.test", harmful)) for word in words]
    urls += [f"http://site{i}.example/q/{word}-{i}{i}" for i in range(5) for word in kind + harmful]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    return [row.asDict() for row in url_filter.judge(pages, RULES).withColumn("label", url_filter.matched(F.col("host"), F.col("path"), RULES)["verdict"])
            .withColumn("calibrates", F.pmod(F.xxhash64("url"), F.lit(5)) == 0).collect()]


def test_harmful_words_are_told_apart_on_hosts_without_a_rule(judged):
    undecided = [row for row in judged if row["rule"] is None]
    assert len(undecided) == 40
    for row in undecided:
        harmful = re.search("casino|jackpot|betting|roulette", row["url"])
        assert row["verdict"] == ("block" if harmful else "allow"), row


def test_scores_equal_a_plain_computation(judged):
    def grams(url: str) -> list[str]:
        host, rest = re.fullmatch(r"https?://([^/]*)/[^/?]*(.*)", url).groups()
        host = "" if host.endswith(".test") else host
        text = re.sub(r"[^a-z0\-._/?=&%]", "*", re.sub("[0-9]", "0", (host + rest).lower()))
        framed = f"^^^{text}$"
        return [framed[i:i + 4] for i in range(len(framed) - 3)]

    learned = {verdict: Counter() for verdict in ("allow", "block")}
    for row in judged:
        if row["label"] and not row["calibrates"]:
            learned[row["label"]].update(grams(row["url"]))

    def chance(counts: Counter, gram: str) -> float:
        estimate = 1 / 38
        for order in range(1, 5):
            seen = sum(n for other, n in counts.items() if other.endswith(gram[4 - order:]))
            context = sum(n for other, n in counts.items() if other[4 - order:3] == gram[4 - order:3])
            estimate = (seen + 4 * estimate) / (context + 4)
        return estimate

    for row in judged[::37]:
        ratios = [math.log(chance(learned["allow"], g) / chance(learned["block"], g)) for g in grams(row["url"])]
        assert row["url_score"] == pytest.approx(sum(ratios) / len(ratios))


@pytest.mark.parametrize("url, left", [
    ("https://shop.good.test/a/b?c", "shop/b?c"), ("http://bad.test", ""), ("http://test.other/x", "test.other"),
    ("http://notgood.test/", "notgood"), ("no address", "no address"), (None, None),
])
def test_models_see_only_what_the_rules_leave_open(spark, url, left):
    part = url_filter.undecided_part(F.lit(url).cast("string"), RULES)
    assert spark.range(1).select(part).first()[0] == left
