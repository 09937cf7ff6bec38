"""Names that are nearly equal, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def _shortened(name: Column) -> Column:
    """The name, and all that is left of it without any one or two of its characters."""
    size = F.length(name)

    def without(text: Column, at: Column) -> Column:
        return F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1))

    def shorter(text: Column, first: Column, last: Column) -> Column:
        places = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: without(text, at))

    one = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    two = F.flatten(F.transform(one, lambda at: shorter(without(name, at), at, size - 1)))
    return F.array_distinct(F.concat(F.array(name), shorter(name, F.lit(1), size), two))


def safelist_typos(roster: DataFrame, safelist: DataFrame) -> DataFrame:
    """Enabled accounts that no safelist entry names, with the entries one or two edits away.

    Two names at most two edits apart are equal once each has lost up to two characters, so they meet
    in a join on those remainders (by hash) and only then are compared. protects_other: the entry
    names another account. Names are lower-cased, not trimmed."""
    entries = safelist.select(F.lower("email").alias("entry")).distinct()
    names = roster.select("email").distinct()
    open_names = names.join(entries, F.col("email") == F.col("entry"), "left_anti")
    left = open_names.select("email", F.explode(_shortened(F.col("email"))).alias("rest")).select("email", F.xxhash64("rest").alias("rest"))
    right = entries.select("entry", F.explode(_shortened(F.col("entry"))).alias("rest")).select("entry", F.xxhash64("rest").alias("rest"))
    met = left.join(right, "rest").select("email", "entry").distinct()
    edits = F.levenshtein("email", "entry", MOST_EDITS)
    near = met.withColumn("edits", edits).where(F.col("edits").between(1, MOST_EDITS))
    protecting = names.select(F.col("email").alias("entry"), F.lit(True).alias("named"))
    near = near.join(protecting, "entry", "left").withColumn("protects_other", F.coalesce("named", F.lit(False)))
    return roster.join(near, "email").select("email", "user_id", "entry", F.col("edits").cast("int").alias("edits"), "protects_other")
