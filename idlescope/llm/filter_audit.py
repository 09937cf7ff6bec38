"""How quality filters interact: what each removes in every order in which they can be applied.

A filter's removals depend on which filters ran before it. Documents are first reduced to counts of
what they fail, so the orders are compared on a small table however many documents there are.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from idlescope.llm.term_matrix import row_sums, term_matrix

#: A: too few words. B: too few different words. C: too many capitals. D: symbols. E: a text seen before.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"


def failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of documents by part, fails (letters of the filters they fail), good and toxic.

    documents: doc_id, text, lang; labels: doc_id, quality, toxic. A null text counts as empty, a null
    lang as the part named by an empty string. Word counts are row sums and entries of the matrix of
    documents and words. Of equal texts, told by 128 bits, all but those with the smallest doc_id
    fail E; a null doc_id counts as the largest. Unlabelled documents are neither good nor toxic, and
    of repeated labels the highest values count.
    """
    own = F.coalesce(F.col("text"), F.lit(""))
    given = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.md5(own.cast("binary")).alias("seal"),
        (100 * F.length(F.regexp_replace(own, "[^A-Z]+", "")) > MOST_CAPITALS_PERCENT * F.length(own)).alias("shouts"),
        own.rlike(SYMBOLS).alias("symbols"), own.alias("text"),
    )
    counted = row_sums(term_matrix(given)[0])
    tests = {
        "A": F.col("n_words") < LEAST_WORDS,
        "B": 100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
        "C": F.col("shouts"),
        "D": F.col("symbols"),
    }
    fails = F.concat(*(F.when(test, name).otherwise("") for name, test in tests.items()))
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    none = F.lit(False)
    cell = ["seal", "part", "fails", "good", "toxic"]
    marked = counted.withColumn("fails", fails).join(marks, "doc_id", "left").select(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id").alias("id"), "seal", "part", "fails",
        F.coalesce("good", none).alias("good"), F.coalesce("toxic", none).alias("toxic"),
    )
    # Added up before anything is gathered by text, so a text that many documents share is a few rows.
    rows = marked.groupBy(*cell, "id").agg(F.count(F.lit(1)).alias("n"))
    cells = rows.groupBy(*cell).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    firsts = cells.groupBy("seal").agg(F.min("first.id").alias("smallest"))
    fresh = F.when(F.col("first.id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = F.array(F.struct(F.lit("").alias("e"), fresh.alias("k")), F.struct(F.lit("E").alias("e"), (F.col("n") - fresh).alias("k")))
    told = cells.join(firsts, "seal").select("part", "fails", "good", "toxic", F.inline(split))
    return told.groupBy("part", F.concat("fails", "e").alias("fails"), "good", "toxic").agg(F.sum("k").alias("n"))


def _among(letter: Column, letters: Column) -> Column:
    return F.instr(letters, letter) > 0


def interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For each part, order of the filters and step: what is kept, removed and lost there.

    counts: the result of failures(). shapley adds up what the step's filter removes in all orders.
    """
    orders = F.lit(["".join(order) for order in permutations(filters)])
    # A document goes at the first filter in the order that it fails.
    places = [F.when(_among(F.lit(letter), F.col("fails")), F.instr("filter_order", letter)) for letter in filters]
    gone_at = F.coalesce(F.least(*places), F.lit(len(filters) + 1))
    ordered = counts.withColumn("filter_order", F.explode(orders)).withColumn("gone_at", gone_at)
    steps = ordered.withColumn("step", F.explode(F.lit(list(range(1, len(filters) + 1)))))
    own = steps.withColumn("own", F.substr("filter_order", "step", F.lit(1)))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    here = F.col("gone_at") == F.col("step")
    result = own.groupBy("part", "filter_order", F.col("step").cast("int").alias("step"), "own").agg(
        total(F.col("gone_at") > F.col("step")).alias("kept"),
        total(here).alias("removed"),
        total((F.col("gone_at") < F.col("step")) & _among(F.col("own"), F.col("fails"))).alias("redundant"),
        total(F.col("fails") == F.col("own")).alias("unique_fails"),
        total(here & F.col("good")).alias("good_lost"),
        total(here & F.col("toxic")).alias("toxic_lost"),
    )
    return result.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
