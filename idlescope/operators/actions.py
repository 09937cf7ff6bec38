"""Planning deactivations as tables: targets after the safelist, a trial account, change
requests, staged waves, a read-back against a later export, and the undo.

Nothing here calls the directory. A plan row carries the SCIM resource and PatchOp body
an external applier sends; the read-back compares the planned users with a fresh export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlescope.functions.columns import active_patch_payload, sorted_distinct
from idlescope.plans.publish import checkpoint_root

PLAN_COLUMNS = ("email", "user_id", "mode", "resource", "payload")


def target_order() -> list[Column]:
    """Trial and wave order: an observed login first (never_logged_in false), then the
    longest idle, then email and user_id so the order is total and repeatable."""
    return [
        F.col("never_logged_in").asc(),
        F.col("days_inactive").desc(),
        F.col("email").asc(),
        F.col("user_id").asc(),
    ]


def safelisted_emails(safelist: DataFrame) -> DataFrame:
    """Lower-cased safelist emails, untrimmed: an entry with stray spaces protects nobody."""
    return safelist.select(F.lower("email").alias("email")).distinct()


def deactivation_targets(candidates: DataFrame, safelist: DataFrame) -> DataFrame:
    """Candidates whose email matches no safelist entry (a left anti join, which keeps
    rows with a null email rather than dropping them as NOT IN would)."""
    return candidates.join(safelisted_emails(safelist), "email", "left_anti")


def protected_candidates(candidates: DataFrame, safelist: DataFrame) -> DataFrame:
    """Candidates held back by the safelist, with the distinct recorded reasons."""
    entries = safelist.select(F.lower("email").alias("email"), "reason")
    return (
        candidates.select("email", "user_id", "days_inactive")
        .join(entries, "email")
        .groupBy("email", "user_id", "days_inactive")
        .agg(sorted_distinct("reason").alias("reasons"))
    )


def canary_target(targets: DataFrame) -> DataFrame:
    """The single trial account: the first target in target order (at most one row).

    Planned as a per-partition top-1 merged at the end; no global sort."""
    return targets.orderBy(*target_order()).limit(1)


def deactivation_plan(targets: DataFrame, dry_run: bool = True, test_one: bool = True) -> DataFrame:
    """One change request per target, cut to the trial account when test_one.

    mode is 'dry_run' or 'apply'; resource is 'Users/<id>'; payload sets active to the
    string "false"."""
    chosen = canary_target(targets) if test_one else targets
    return change_requests(chosen, "false", dry_run)


def change_requests(users: DataFrame, active_value: str, dry_run: bool) -> DataFrame:
    return users.select(
        "email",
        "user_id",
        F.lit("dry_run" if dry_run else "apply").alias("mode"),
        F.concat(F.lit("Users/"), F.col("user_id")).alias("resource"),
        active_patch_payload(active_value).alias("payload"),
    )


def deactivation_readback(plan: DataFrame, directory_after: DataFrame) -> DataFrame:
    """Each planned change against a later export: confirmed (active false), still_active
    (true) or unknown (missing from the export, or active null)."""
    after = directory_after.select(F.col("id").alias("user_id"), "active")
    outcome = (
        F.when(F.col("active") == F.lit(False), F.lit("confirmed"))
        .when(F.col("active") == F.lit(True), F.lit("still_active"))
        .otherwise(F.lit("unknown"))
    )
    return plan.select("email", "user_id").join(after, "user_id", "left").select(
        "email", "user_id", "active", outcome.alias("outcome")
    )


def reactivation_plan(readback: DataFrame, dry_run: bool = True) -> DataFrame:
    """The undo: re-enable accounts whose deactivation was confirmed."""
    confirmed = readback.where(F.col("outcome") == "confirmed")
    return change_requests(confirmed, "true", dry_run)


def with_positions(df: DataFrame, order: list[Column], ranges: int) -> DataFrame:
    """Add `position`, the 1-based rank of each row in a total order, without moving all
    rows to one task.

    Rows are range-partitioned on the order keys and saved, so that the ranges are drawn once.
    They are numbered inside each range and shifted by the sizes of the ranges before them. Only the per-range sizes (one row per range,
    so bounded by `ranges`) are gathered and broadcast.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn("position", (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_range", "_local", "_offset")
    )


def deactivation_waves(targets: DataFrame, first_wave: int = 10, ranges: int = 64) -> DataFrame:
    """Staged rollout: wave 0 is the trial account (position 1); wave k >= 1 holds the next
    first_wave * 2^(k-1) targets, so waves double in size and the last may be short."""
    positioned = with_positions(targets.select("email", "user_id", "never_logged_in", "days_inactive"),
                                target_order(), ranges)
    # position p >= 2 is in the smallest wave k with p - 1 <= first_wave * (2^k - 1).
    # The logarithm gives a first guess; exact integer bounds correct any rounding.
    q = F.col("position").cast("long") - F.lit(1)
    guess = F.ceil(F.log2(q / F.lit(first_wave) + F.lit(1))).cast("int")

    def filled(k: Column) -> Column:
        return F.lit(first_wave).cast("long") * (F.pow(F.lit(2), k).cast("long") - F.lit(1))

    k = (
        F.when(filled(guess - F.lit(1)) >= q, guess - F.lit(1))
        .when(filled(guess) < q, guess + F.lit(1))
        .otherwise(guess)
    )
    wave = F.when(F.col("position") == 1, F.lit(0)).otherwise(k).cast("int")
    return positioned.select("email", "user_id", "position", wave.alias("wave"))
