"""Data quality of the inputs: audit rows that weaken the evidence, safelist entries that
protect nobody."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.functions.columns import utc_date

AUDIT_ISSUES = ("date_mismatch", "duplicate", "missing_actor", "missing_params", "missing_status")


def _missing_actor() -> F.Column:
    return F.col("user_identity").isNull() | F.col("user_identity.email").isNull()


def _missing_status() -> F.Column:
    return F.col("response").isNull() | F.col("response.status_code").isNull()


def audit_quality_report(audit: DataFrame) -> DataFrame:
    """Per event_date: stored rows, distinct events, re-delivered copies and rows missing
    the actor or the status that dormancy evidence relies on."""
    return (
        audit.groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("event_id").alias("events"),
            F.count_if(_missing_actor()).alias("null_actor_rows"),
            F.count_if(_missing_status()).alias("null_status_rows"),
        )
        .select(
            "event_date",
            "row_count",
            "events",
            (F.col("row_count") - F.col("events")).alias("duplicate_rows"),
            "null_actor_rows",
            "null_status_rows",
        )
    )


def audit_event_issues(audit: DataFrame) -> DataFrame:
    """One row per event_id with its number of stored copies, the sorted list of issues
    that apply, and one copy of the event's columns.

    One shuffle on event_id (evenly spread identifiers) gives both the de-duplicated log
    and the quarantine list."""
    cols = [c for c in audit.columns if c != "event_id"]
    per_event = audit.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(_missing_actor()).alias("missing_actor"),
        F.max(_missing_status()).alias("missing_status"),
        F.max(F.col("request_params").isNull()).alias("missing_params"),
        F.max(~F.col("event_date").eqNullSafe(utc_date("event_time"))).alias("date_mismatch"),
        *[F.any_value(c).alias(c) for c in cols],
    )
    flags = {
        "date_mismatch": F.col("date_mismatch"),
        "duplicate": F.col("copies") > 1,
        "missing_actor": F.col("missing_actor"),
        "missing_params": F.col("missing_params"),
        "missing_status": F.col("missing_status"),
    }
    issues = F.filter(
        F.array(*[F.when(flags[name], F.lit(name)) for name in AUDIT_ISSUES]), lambda x: x.isNotNull()
    )
    return per_event.select("event_id", *cols, "copies", issues.alias("issues"))


def quarantined(issues: DataFrame) -> DataFrame:
    """Events with at least one issue: (event_id, copies, issues)."""
    return issues.where(F.size("issues") > 0).select("event_id", "copies", "issues")


def safelist_hygiene(safelist: DataFrame, directory: DataFrame, roster: DataFrame) -> DataFrame:
    """Each safelist entry with its normalized form and the problems that stop it from
    protecting anyone: untrimmed, repeated, no_account, ineffective (sorted)."""
    normalized = F.lower(F.trim("email"))
    entries = safelist.select("email", "added_at", normalized.alias("normalized"))
    repeats = entries.groupBy("normalized").agg(F.count(F.lit(1)).alias("n_same"))
    accounts = (
        directory.where(F.col("userName").isNotNull())
        .select(F.lower(F.trim("userName")).alias("normalized"))
        .distinct()
        .withColumn("has_account", F.lit(True))
    )
    protected = roster.select(F.col("email").alias("lowered")).distinct().withColumn("protects", F.lit(True))
    j = (
        entries.withColumn("lowered", F.lower("email"))
        .join(repeats, "normalized", "left")
        .join(accounts, "normalized", "left")
        .join(protected, "lowered", "left")
    )
    flags = [
        ("ineffective", F.col("protects").isNull()),
        ("no_account", F.col("has_account").isNull()),
        ("repeated", F.col("n_same") > 1),
        ("untrimmed", F.col("email") != F.trim("email")),
    ]
    issues = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in flags]), lambda x: x.isNotNull())
    return j.select("email", "added_at", "normalized", issues.alias("issues"))
