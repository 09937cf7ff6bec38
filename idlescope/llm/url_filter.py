"""URL filters: host and path rules, and a character model for URLs that no rule decides.

Two variable-order Markov models are learned, one from accepted and one from rejected URLs. They do
not see the parts that the rules look at, which tell what rule fits and nothing about other URLs.
A character's probability after the three before it falls back, in shares that follow the evidence,
on shorter contexts. A URL passes if the difference of its two log-likelihoods per character
reaches a threshold, calibrated on accepted URLs that the models have not seen. Everything is a
DataFrame expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from idlescope.plans.publish import checkpoint_root

ORDER = 4

#: Characters are folded to these; letters stay, digits become 0 and all others *. The 38 symbols
#: bound the models to 38 ** ORDER sequences, so that they can be sent to every task.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0-._/?=&%*^$"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, on paths that begin with `path`."""

    host: str
    path: str
    verdict: str


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matched(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def undecided_part(url: Column, rules: tuple[Rule, ...]) -> Column:
    """What the rules do not look at in a URL.

    The host loses the labels at its end that occur in rules, the path as many segments as the rules'
    longest path has. Without `://` the whole text is left."""
    labels = "|".join(sorted({re.escape(label) for rule in rules for label in rule.host.split(".")}))
    depth = max((rule.path.rstrip("/").count("/") for rule in rules), default=0)
    host, _ = parts(url)
    rest = F.regexp_replace(F.regexp_replace(url, "^.*?://[^/?#]*", ""), f"^(/[^/?#]*){{0,{depth}}}", "")
    return F.when(F.instr(url, "://") > 0, F.concat(F.regexp_replace(host, f"(^|\\.)(({labels})(\\.|$))+$", ""), rest)).otherwise(url)


def sequences(text: Column) -> Column:
    """Every character with the ORDER - 1 before it; a start and an end mark count as characters."""
    folded = F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]", "0"), "[^a-z0\\-._/?=&%]", "*")
    framed = F.concat(F.lit("^" * (ORDER - 1)), folded, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(framed) - (ORDER - 1)), lambda at: F.substr(framed, at, F.lit(ORDER)))


def likelihood_ratios(counts: DataFrame, weight: float = 4.0) -> DataFrame:
    """seq and ratio: log P(accepted) - log P(rejected) of its last character after the others.

    counts: seq, accepted and rejected. At each order, the shorter context counts as `weight`
    observations; the shortest falls back on equal shares.
    """
    totals = counts.agg(F.sum("accepted"), F.sum("rejected")).first()
    models = {}
    for name, total in zip(("accepted", "rejected"), totals):
        chance = F.lit(1 / len(SYMBOLS))
        for order in range(1, ORDER + 1):
            seen = F.sum(name).over(Window.partitionBy(F.substring("seq", ORDER + 1 - order, order)))
            context = F.sum(name).over(Window.partitionBy(F.substring("seq", ORDER + 1 - order, order - 1))) if order > 1 else F.lit(total or 0)
            chance = (seen + weight * chance) / (context + weight)
        models[name] = F.log(chance)
    return counts.select("seq", (models["accepted"] - models["rejected"]).alias("ratio"))


def judge(pages: DataFrame, rules: tuple[Rule, ...], url: str = "url", least_recall: float = 0.95) -> DataFrame:
    """The pages with host, path, rule, verdict and url_score after them.

    The rules decide where one fits, and label the URLs from which the models learn; one in five of
    the labelled URLs only calibrates. The threshold lets `least_recall` of the accepted ones pass
    and is never above 0, so that a URL more like accepted ones always passes. URLs without `://`
    are judged by their whole text, a null one as empty. Columns of the pages with these five names
    are replaced.
    """
    host, path = parts(F.col(url))
    rows = pages.drop("host", "path", "rule", "verdict", "url_score").withColumns({"host": host, "path": path})
    rows = rows.withColumns({"_rule": matched(F.col("host"), F.col("path"), rules), "_url": F.coalesce(F.col(url), F.lit(""))})
    urls = rows.groupBy("_url").agg(F.first("_rule.verdict").alias("label")).withColumn("calibrates", F.pmod(F.xxhash64("_url"), F.lit(5)) == 0)
    # A URL gives a row for each character, so URLs stay spread over many tasks however small they are.
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = urls.repartition(tasks, F.xxhash64("_url")).withColumn("seq", F.explode(sequences(undecided_part(F.col("_url"), rules))))
    learned = lambda verdict: F.count_if((F.col("label") == verdict) & ~F.col("calibrates"))
    counts = spread.groupBy("seq").agg(learned("allow").alias("accepted"), learned("block").alias("rejected"))
    checkpoint_root(pages.sparkSession)
    ratios = likelihood_ratios(counts.checkpoint())
    scores = spread.join(F.broadcast(ratios), "seq").groupBy("_url").agg(
        F.avg("ratio").alias("url_score"), F.first("label").alias("label"), F.first("calibrates").alias("calibrates")
    ).checkpoint()
    accepted = scores.filter("label = 'allow' AND calibrates")
    threshold = accepted.agg(F.percentile_approx("url_score", 1 - least_recall)).first()[0]
    threshold = min(threshold or 0.0, 0.0)
    judged = rows.join(scores.select("_url", "url_score"), "_url").withColumns({
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce("_rule.verdict", F.when(F.col("url_score") >= threshold, "allow").otherwise("block")),
    })
    return judged.drop("_url", "_rule")
