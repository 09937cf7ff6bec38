"""Which positions of a paged listing its landed pages cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from idlescope.operators.roster import parsed_pages
from idlescope.plans.publish import checkpoint_root


def page_coverage(pages: DataFrame, ranges: int = 64) -> DataFrame:
    """first_position, last_position and pages for every run of positions that equally many pages cover.

    A page with a list of n users covers n positions from its start_index; positions below 1 do not
    count. Runs with 0 pages are missing. The last row has no last_position and counts the pages
    without users that start right after the end: 0 means that the end was never seen.

    The places where coverage changes are dealt out in ranges of positions. Only one row for each
    range is gathered, to carry totals and ends from range to range."""
    checkpoint_root(pages.sparkSession)
    readable = F.col("is_object") & F.col("has_list")
    users = F.when(readable, F.size("resources")).otherwise(0)
    landed = parsed_pages(pages, "start_index").select("start_index", readable.alias("readable"), users.cast("long").alias("n")).checkpoint()
    after = F.col("start_index") + F.col("n")
    end = landed.agg(F.greatest(F.max("start_index"), F.max(after), F.lit(1))).scalar()

    covering = landed.where((F.col("n") > 0) & (after > 1))
    edges = F.array(F.struct(F.greatest("start_index", F.lit(1)).alias("at"), F.lit(1).alias("change")), F.struct(after.alias("at"), F.lit(-1).alias("change")))
    first = pages.sparkSession.range(1).select(F.lit(1).cast("long").alias("at"), F.lit(0).alias("change"))
    changes = covering.select(F.inline(edges)).unionByName(first).groupBy("at").agg(F.sum("change").alias("change"))
    changes = changes.where((F.col("change") != 0) | (F.col("at") == 1))
    dealt = changes.repartitionByRange(ranges, "at").withColumn("part", F.spark_partition_id()).checkpoint()

    parts = dealt.groupBy("part").agg(F.sum("change").alias("sum"), F.min("at").alias("begin"))
    in_order = Window.orderBy("part")
    carried = parts.select("part", F.coalesce(F.sum("sum").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"),
                           F.lead("begin").over(in_order).alias("next_part"))
    within = Window.partitionBy("part").orderBy("at")
    runs = dealt.select("part", "at", F.sum("change").over(within).alias("own"), F.lead("at").over(within).alias("next")).join(F.broadcast(carried), "part")
    runs = runs.select(F.col("at").alias("first_position"), (F.coalesce("next", "next_part", end) - 1).alias("last_position"), (F.col("own") + F.col("carried")).alias("pages"))
    last = landed.agg(F.count_if(F.col("readable") & (F.col("n") == 0) & (F.col("start_index") == end)).alias("pages"))
    last = last.select(end.cast("long").alias("first_position"), F.lit(None).cast("long").alias("last_position"), "pages")
    return runs.where(F.col("last_position") >= F.col("first_position")).unionByName(last)
