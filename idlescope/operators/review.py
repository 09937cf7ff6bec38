"""Checks an operator runs before trusting the candidates: action names, history length,
the evidence behind each flag, and signs of activity the login list does not count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.functions.columns import days_from, evidence_basis, literal_rows
from idlescope.operators import signals
from idlescope.policy import DEFAULT_POLICY, Policy


def action_profile(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Events and time span of each action of the audited service, busiest first.

    Copies are counted as stored: this profiles the log, not the events."""
    return (
        events.where(signals.in_service(policy))
        .groupBy("action_name")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_time").alias("earliest"),
            F.max("event_time").alias("latest"),
        )
        .orderBy(F.desc("events"), "action_name")
    )


def action_coverage(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every observed or configured action of the service with its role and event count.

    role is 'login', 'provisioning' or 'unclassified' by exact membership; a configured
    action never seen has 0 events. The configured names are unioned in, not joined, so
    the plan is one aggregation."""
    names = list(dict.fromkeys(policy.login_actions + policy.provisioning_actions))
    configured = literal_rows(events.sparkSession, "action_name", names, "string").withColumn(
        "events", F.lit(0).cast("bigint")
    )
    seen = events.where(signals.in_service(policy)).groupBy("action_name").agg(F.count(F.lit(1)).alias("events"))
    role = (
        F.when(signals.is_login(policy), F.lit("login"))
        .when(signals.is_provisioning(policy), F.lit("provisioning"))
        .otherwise(F.lit("unclassified"))
    )
    return (
        seen.unionByName(configured)
        .groupBy("action_name")
        .agg(F.sum("events").alias("events"))
        .select("action_name", role.alias("role"), F.col("events").cast("bigint").alias("events"))
    )


def audit_span_check(events: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Whether floor-to-review-date reaches the threshold, so that flags are provable.

    One row; on an empty log the times and span are null and covers_policy is false."""
    return (
        events.where(signals.in_service(policy))
        .agg(F.min("event_time").alias("earliest"), F.max("event_time").alias("latest"))
        .withColumn("span_days", days_from("earliest", as_of))
        .withColumn(
            "covers_policy", F.coalesce(F.col("span_days") >= F.lit(policy.inactivity_days), F.lit(False))
        )
    )


def baseline_summary(candidates: DataFrame) -> DataFrame:
    """Never-logged-in candidates split by whether an onboarding event backs them or only
    the floor does; zero to two rows."""
    return (
        candidates.where("never_logged_in")
        .groupBy(F.col("onboarded_ts").isNotNull().alias("has_onboarding_event"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("effective_last_activity").alias("earliest"),
            F.max("effective_last_activity").alias("latest"),
        )
    )


def uncounted_activity(
    candidates: DataFrame, events: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flagged accounts that were the actor of successful service events fewer than
    `inactivity_days` before the review date: likely false positives.

    One row per candidate row and action. The events are aggregated per (email, action)
    before the join, so the join never fans out over raw events.
    """
    recent = (
        events.where(
            (F.col("event_date") > F.lit(as_of - dt.timedelta(days=policy.inactivity_days)))
            & signals.in_service(policy)
            & signals.succeeded(policy)
            & F.col("actor_email").isNotNull()
        )
        .groupBy(F.lower("actor_email").alias("email"), "action_name")
        .agg(F.count_distinct("event_id").alias("events"), F.max("event_time").alias("latest"))
    )
    return candidates.select("email", "user_id").join(recent, "email").select(
        "email", "user_id", "action_name", "events", "latest"
    )


def days_inactive_distribution(activity: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Roster accounts by evidence basis and idle-day bucket (multiples of bucket_days)."""
    bucket = (F.floor(F.col("days_inactive") / F.lit(bucket_days)) * F.lit(bucket_days)).cast("int")
    return (
        activity.where(F.col("days_inactive").isNotNull())
        .groupBy(evidence_basis().alias("basis"), bucket.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def threshold_sensitivity(
    roster: DataFrame,
    events: DataFrame,
    as_of: dt.date,
    thresholds=(30, 60, 90, 180, 270),
    lookback_margin: int = 10,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Flag counts under several thresholds, each with lookback = threshold + margin.

    One pass: logins are scanned once over the widest lookback and reduced per email to
    one latest-login column per threshold (a conditional max), then every roster row is
    judged under all thresholds at once. An ungrouped aggregate keeps zero rows visible.
    """
    thresholds = sorted(thresholds)
    lookbacks = [t + lookback_margin for t in thresholds]
    for t, lb in zip(thresholds, lookbacks):
        policy.replace(inactivity_days=t, lookback_days=lb)
    widest = policy.replace(inactivity_days=max(thresholds), lookback_days=max(lookbacks))
    logins = signals.counted_logins(events, widest, as_of)
    per_email = logins.groupBy("email").agg(
        *[
            F.max(F.when(F.col("event_date") >= F.lit(as_of - dt.timedelta(days=lb)), F.col("event_time"))).alias(
                f"login_{i}"
            )
            for i, lb in enumerate(lookbacks)
        ]
    )
    onboarded = signals.first_provisioning(events, policy)
    floor = signals.audit_floor(events, policy).scalar()
    j = roster.select("email").join(per_email, "email", "left").join(onboarded, "email", "left")
    aggs = []
    for i, t in enumerate(thresholds):
        login = F.col(f"login_{i}")
        days = days_from(F.coalesce(login, F.col("onboarded_ts"), floor), as_of)
        flagged = days >= F.lit(t)
        aggs.append(F.count_if(flagged).alias(f"flagged_{i}"))
        aggs.append(F.count_if(flagged & login.isNull()).alias(f"never_{i}"))
    totals = j.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).cast("int").alias("threshold_days"),
                F.lit(lb).cast("int").alias("lookback_days"),
                F.col(f"flagged_{i}").cast("bigint").alias("flagged"),
                F.col(f"never_{i}").cast("bigint").alias("never_logged_in"),
            )
            for i, (t, lb) in enumerate(zip(thresholds, lookbacks))
        ]
    )
    return totals.select(F.inline(rows))


def candidate_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """How the candidate list moved between two runs, keyed by user_id: accounts that
    entered, left, or stayed with a different evidence basis."""
    b = before.select("user_id", F.col("email").alias("email_b"), evidence_basis().alias("basis_before"),
                      F.col("days_inactive").alias("days_inactive_before"))
    a = after.select("user_id", F.col("email").alias("email_a"), evidence_basis().alias("basis_after"),
                     F.col("days_inactive").alias("days_inactive_after"))
    j = b.join(a, "user_id", "full_outer")
    change = (
        F.when(F.col("basis_before").isNull(), F.lit("entered"))
        .when(F.col("basis_after").isNull(), F.lit("left"))
        .when(F.col("basis_before") != F.col("basis_after"), F.lit("basis_changed"))
    )
    return j.select(
        "user_id",
        F.coalesce("email_a", "email_b").alias("email"),
        change.alias("change"),
        "basis_before",
        "basis_after",
        "days_inactive_before",
        "days_inactive_after",
    ).where(F.col("change").isNotNull())
