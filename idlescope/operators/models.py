"""Learned and heuristic signals around dormancy: a 30-day dormancy forecast, login-like
action suggestions, unusual sign-ins, and linking one person's identities.

All four are distributed aggregations and joins; the only gathered pieces are small
model tables (one row per feature cell or per action), broadcast by size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlescope.functions.columns import evidence_basis, is_human, utc_date
from idlescope.operators import backfill, signals
from idlescope.operators.components import connected_components
from idlescope.policy import DEFAULT_POLICY, Policy

# -- dormancy forecast -------------------------------------------------------------------------


def _forecast_features(activity: DataFrame, bucket_days: int) -> DataFrame:
    idle = F.greatest(F.col("days_inactive"), F.lit(0))
    return activity.withColumn("basis", evidence_basis()).withColumn(
        "idle_bucket", (F.floor(idle / F.lit(bucket_days)) * F.lit(bucket_days)).cast("int")
    )


def forecast_training_rows(roster: DataFrame, events: DataFrame, train_dates: list[dt.date], horizon_days: int = 30,
                           policy: Policy = DEFAULT_POLICY, bucket_days: int = 10) -> DataFrame:
    """Back-tested examples: accounts unflagged at each past date R with their features,
    labelled by whether a review at R + horizon (over the log as it stood then) flagged them."""
    threshold = F.lit(policy.inactivity_days)
    before = backfill.activity_at(roster, events, train_dates, policy).where(F.col("days_inactive") < threshold)
    later_dates = [d + dt.timedelta(days=horizon_days) for d in train_dates]
    after = backfill.activity_at(roster, events, later_dates, policy).select(
        F.date_sub("as_of", horizon_days).alias("as_of"),
        "user_id",
        (F.col("days_inactive") >= threshold).alias("label"),
    )
    return _forecast_features(before, bucket_days).join(after, ["as_of", "user_id"]).select(
        "as_of", "user_id", "basis", "idle_bucket", F.col("label").cast("int").alias("label")
    )


def fit_forecast(training: DataFrame, prior_weight: float = 1.0) -> DataFrame:
    """Flag rate per (basis, idle bucket), shrunk toward the idle bucket's rate.

    One row per cell, so the model is bounded by the number of cells (a few dozen)."""
    by_bucket = training.groupBy("idle_bucket").agg(F.avg("label").alias("bucket_rate"))
    cells = training.groupBy("basis", "idle_bucket").agg(
        F.sum("label").alias("positives"), F.count(F.lit(1)).alias("support")
    )
    return cells.join(by_bucket, "idle_bucket").select(
        "basis",
        "idle_bucket",
        "support",
        ((F.col("positives") + F.lit(prior_weight) * F.col("bucket_rate")) / (F.col("support") + F.lit(prior_weight))).alias(
            "rate"
        ),
    )


def apply_forecast(activity: DataFrame, model: DataFrame, horizon_days: int = 30,
                   policy: Policy = DEFAULT_POLICY, bucket_days: int = 10) -> DataFrame:
    """Probability that each unflagged account is flagged within the horizon.

    An account with fewer than threshold - horizon idle days cannot reach the threshold in
    time (activity only resets the count), so its probability is exactly 0. Cells never
    seen in training fall back to the overall rate of that idle bucket, then to 0."""
    threshold = policy.inactivity_days
    current = _forecast_features(activity.where(F.col("days_inactive") < F.lit(threshold)), bucket_days)
    bucket_rates = model.groupBy("idle_bucket").agg(
        (F.sum(F.col("rate") * F.col("support")) / F.sum("support")).alias("bucket_rate")
    )
    reachable = F.col("days_inactive") + F.lit(horizon_days) >= F.lit(threshold)
    scored = (
        current.join(F.broadcast(model.select("basis", "idle_bucket", "rate", "support")), ["basis", "idle_bucket"], "left")
        .join(F.broadcast(bucket_rates), "idle_bucket", "left")
    )
    probability = F.when(reachable, F.coalesce("rate", "bucket_rate", F.lit(0.0))).otherwise(F.lit(0.0))
    return scored.select(
        "email",
        "user_id",
        "days_inactive",
        "basis",
        probability.cast("double").alias("probability"),
        F.coalesce(F.col("support"), F.lit(0)).cast("bigint").alias("training_examples"),
    )


# -- login-like actions ---------------------------------------------------------------------------

_PROFILE = ("human_share", "success_share", "auth_param_share", "user_param_share", "workspace_share")


def action_profiles(events_with_params: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Behaviour of each action of the audited service: how often its actor is a person,
    it succeeds, it carries sign-in parameters, and it happens inside a workspace."""
    keys = F.map_keys("request_params")
    return (
        events_with_params.where(signals.in_service(policy))
        .groupBy("action_name")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.approx_count_distinct(F.lower("actor_email")).alias("actors"),
            F.avg(is_human("actor_email").cast("double")).alias("human_share"),
            F.avg((F.col("status_code") == F.lit(policy.success_status)).cast("double")).alias("success_share"),
            F.avg(F.coalesce(F.array_contains(keys, "authenticationMethod"), F.lit(False)).cast("double")).alias(
                "auth_param_share"
            ),
            F.avg(F.coalesce(F.array_contains(keys, "user"), F.lit(False)).cast("double")).alias("user_param_share"),
            F.avg((F.col("workspace_id") != F.lit(policy.account_workspace)).cast("double")).alias("workspace_share"),
        )
        .fillna(0.0, subset=list(_PROFILE))
    )


def classify_actions(profiles: DataFrame, policy: Policy = DEFAULT_POLICY, min_similarity: float = 0.95) -> DataFrame:
    """Compare each action's profile with the mean profile of the configured login
    actions (cosine similarity) and suggest unclassified ones that look like logins."""
    role = (
        F.when(signals.is_login(policy), F.lit("login"))
        .when(signals.is_provisioning(policy), F.lit("provisioning"))
        .otherwise(F.lit("unclassified"))
    )
    # The mean login profile is one row: a scalar subquery, computed once, no join.
    centroid = (
        profiles.where(signals.is_login(policy))
        .agg(F.struct(*[F.avg(c).alias(c) for c in _PROFILE]).alias("c"))
        .scalar()
    )
    dot = sum((F.col(c) * centroid.getField(c) for c in _PROFILE), F.lit(0.0))
    norm_a = F.sqrt(sum((F.col(c) * F.col(c) for c in _PROFILE), F.lit(0.0)))
    norm_b = F.sqrt(sum((centroid.getField(c) * centroid.getField(c) for c in _PROFILE), F.lit(0.0)))
    similarity = F.when((norm_a > 0) & (norm_b > 0), dot / (norm_a * norm_b))
    return profiles.select(
        "action_name",
        role.alias("role"),
        "events",
        "actors",
        *_PROFILE,
        F.round(similarity, 4).alias("login_similarity"),
        ((role == "unclassified") & (similarity >= F.lit(min_similarity))).alias("suggest_as_login"),
    )


# -- unusual sign-ins ------------------------------------------------------------------------------


def score_logins(logins: DataFrame, dormant_days: int = 90) -> DataFrame:
    """Score each successful login: a first sign-in from a new address or a new client,
    and a long gap since the account's previous login day (a dormant account waking up).

    logins: one row per event with email, event_id, event_time, source_ip_address, user_agent.
    New address/client are judged against the account's earlier logins; the first login
    of an account is not new. The gap comes from one row per (account, day), so even the
    busiest account is at most one row per day in the window that finds the previous day.
    """
    # The small tables below are joined to the logins by account and exact time, so the logins of a
    # very busy account spread over all tasks.
    first_seen = logins.groupBy("email").agg(F.min("event_time").alias("account_first"))
    first_ip = logins.groupBy("email", "source_ip_address").agg(F.min("event_time").alias("ip_first"))
    first_ua = logins.groupBy("email", "user_agent").agg(F.min("event_time").alias("ua_first"))
    days = logins.groupBy("email", utc_date("event_time").alias("day")).agg(F.min("event_time").alias("day_first"))
    prev_day = F.lag("day").over(Window.partitionBy("email").orderBy("day"))
    days = days.withColumn("previous_day", prev_day)
    later_ip = first_ip.join(first_seen, "email").where("ip_first > account_first")
    later_ua = first_ua.join(first_seen, "email").where("ua_first > account_first")
    scored = (
        logins.join(later_ip.select("email", "source_ip_address", F.col("ip_first").alias("event_time"), F.lit(True).alias("_ip")),
                    ["email", "source_ip_address", "event_time"], "left")
        .join(later_ua.select("email", "user_agent", F.col("ua_first").alias("event_time"), F.lit(True).alias("_ua")),
              ["email", "user_agent", "event_time"], "left")
        .join(days.where("previous_day IS NOT NULL").select(
            "email", F.col("day_first").alias("event_time"), F.datediff("day", "previous_day").alias("_gap")), ["email", "event_time"], "left")
    )
    new_address, new_client = F.coalesce("_ip", F.lit(False)), F.coalesce("_ua", F.lit(False))
    gap = F.coalesce("_gap", F.lit(0))
    dormant = F.least(gap / F.lit(dormant_days), F.lit(1.0))
    score = (F.lit(2.0) * dormant + new_address.cast("double") + new_client.cast("double")) / F.lit(4.0)
    return scored.select(
        "event_id",
        "email",
        "event_time",
        "source_ip_address",
        "user_agent",
        gap.cast("int").alias("days_since_previous_login"),
        new_address.alias("new_address"),
        new_client.alias("new_client"),
        F.round(score, 4).alias("anomaly_score"),
    )


# -- identities of one person ---------------------------------------------------------------------


def _normalized(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def identity_edges(directory: DataFrame, hr: DataFrame, audit: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """Records and the links between them, as (record, key) pairs.

    A record is a directory account, an HR record or an audit identity; a key is a
    normalized address (trimmed, lower-cased) or a directory id. Two records sharing a key
    belong to one person; blank addresses link nobody. Case and spacing differences meet at the normalized address,
    rehires share their work email, and a renamed account meets its old address through
    the provisioning events that name both the account id and the address."""
    dir_records = directory.select(
        F.lit("directory").alias("source"), F.col("id").alias("record_key"), F.col("userName").alias("address")
    )
    dir_edges = directory.select(F.concat(F.lit("directory:"), "id").alias("record"), F.concat(F.lit("id:"), "id").alias("key"))
    dir_addr = directory.where(F.col("userName").isNotNull()).select(
        F.concat(F.lit("directory:"), "id").alias("record"), F.concat(F.lit("addr:"), _normalized("userName")).alias("key")
    )
    hr_records = hr.select(
        F.lit("hr").alias("source"), F.col("employee_id").cast("string").alias("record_key"), F.col("work_email").alias("address")
    )
    hr_addr = hr.where(F.col("work_email").isNotNull()).select(
        F.concat(F.lit("hr:"), F.col("employee_id").cast("string")).alias("record"),
        F.concat(F.lit("addr:"), _normalized("work_email")).alias("key"),
    )
    events = audit.select(
        "service_name",
        "action_name",
        "workspace_id",
        F.col("user_identity.email").alias("actor_email"),
        F.col("request_params").getItem("targetUserName").alias("target_user_name"),
        F.col("request_params").getItem("targetUserId").alias("target_user_id"),
    )
    actors = events.where(is_human("actor_email")).select(_normalized("actor_email").alias("a")).distinct()
    audit_records = actors.select(F.lit("audit").alias("source"), F.col("a").alias("record_key"), F.col("a").alias("address"))
    audit_addr = actors.select(F.concat(F.lit("audit:"), "a").alias("record"), F.concat(F.lit("addr:"), "a").alias("key"))
    renames = (
        signals.provisioning_events(events, policy)
        .where(F.col("target_user_id").isNotNull())
        .select(
            F.concat(F.lit("id:"), "target_user_id").alias("record"),
            F.concat(F.lit("addr:"), _normalized("target_user_name")).alias("key"),
        )
        .distinct()
    )
    records = dir_records.unionByName(hr_records).unionByName(audit_records)
    edges = dir_edges.unionByName(dir_addr).unionByName(hr_addr).unionByName(audit_addr).unionByName(renames)
    edges = edges.where(F.col("key") != "addr:")
    return records, edges


def resolve_identities(records: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per record with a person_id shared by all records of the same person."""
    labels = connected_components(edges, "record", "key")
    node = F.concat(F.col("source"), F.lit(":"), F.col("record_key"))
    person = labels.select(F.col("node").alias("_node"), F.col("component").alias("person_key"))
    return (
        records.withColumn("_node", node)
        .join(person, "_node", "left")
        .select(
            F.sha2(F.coalesce("person_key", "_node"), 256).substr(1, 16).alias("person_id"),
            "source",
            "record_key",
            "address",
            F.lower(F.trim("address")).alias("normalized_address"),
        )
    )

