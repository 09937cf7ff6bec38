"""Who signs in, how often, and which accounts look wrong against the roster.

Distinct counts of `event_id` make re-delivered copies count once. Spark plans a single
distinct aggregate as a partial aggregation on (group, event_id) shuffled on both keys,
then a count per group, so a very busy actor is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idlescope.functions.columns import days_from, email_domain, is_human, sorted_distinct, utc_date
from idlescope.operators import signals
from idlescope.policy import DEFAULT_POLICY, Policy


def daily_active_users(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct human accounts with a counted login on each day of the log."""
    return (
        signals.counted_logins(events, policy, None)
        .groupBy("event_date")
        .agg(F.count_distinct("email").alias("active_users"))
    )


def monthly_active_users(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct human accounts with a counted login in each calendar month."""
    return (
        signals.counted_logins(events, policy, None)
        .groupBy(F.trunc("event_date", "month").alias("month"))
        .agg(F.count_distinct("email").alias("active_users"))
    )


def workspace_last_login(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Latest counted login and login count per human actor and workspace, whole log."""
    return (
        signals.counted_logins(events, policy, None)
        .groupBy("email", "workspace_id")
        .agg(F.max("event_time").alias("last_login_ts"), F.count_distinct("event_id").alias("logins"))
    )


def login_failure_trend(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Failed logins per day and status, with the number of distinct accounts affected."""
    failed = events.where(
        signals.in_service(policy)
        & signals.is_login(policy)
        & F.col("status_code").isNotNull()
        & (F.col("status_code") != F.lit(policy.success_status))
    )
    return failed.groupBy("event_date", "status_code").agg(
        F.count_distinct("event_id").alias("failures"),
        F.count_distinct(F.lower("actor_email")).alias("users"),
    )


def top_actors(events: DataFrame, n: int = 20) -> DataFrame:
    """The n busiest actors (distinct events), ties by actor; the limit is the report.

    Counting is distributed; only the final top-n is ranked in one place, and Spark
    plans orderBy+limit as a per-partition top-n merged at the end."""
    counts = (
        events.where(F.col("actor_email").isNotNull())
        .groupBy(F.lower("actor_email").alias("actor"))
        .agg(F.count_distinct("event_id").alias("events"))
    )
    top = counts.orderBy(F.desc("events"), "actor").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("events"), "actor"))
    return top.select(rank.cast("int").alias("actor_rank"), "actor", "events")


def service_principal_activity(events: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Activity of non-human actors (identity without '@'), any service, names as stored."""
    sp = events.where(F.col("actor_email").isNotNull() & ~is_human("actor_email"))
    return (
        sp.groupBy(F.col("actor_email").alias("actor"))
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.count_distinct(F.when(signals.succeeded(policy), F.col("event_id"))).alias("successful_events"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .withColumn("days_since_last", days_from("last_seen", as_of))
    )


def api_only_users(
    activity: DataFrame, events: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY,
    api_action: str = "oidcTokenAuthorization",
) -> DataFrame:
    """Accounts with no counted login in the lookback that still made successful API calls."""
    calls = (
        events.where(
            signals.in_lookback(policy, as_of)
            & signals.in_service(policy)
            & (F.col("action_name") == F.lit(api_action))
            & signals.succeeded(policy)
        )
        .groupBy(F.lower("actor_email").alias("email"))
        .agg(F.count_distinct("event_id").alias("api_calls"), F.max("event_time").alias("last_api_call"))
    )
    return (
        activity.where("never_logged_in")
        .select("email", "user_id")
        .join(calls, "email")
        .select("email", "user_id", "api_calls", "last_api_call")
    )


def token_only_users(roster: DataFrame, events: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY,
                     token_action: str = "tokenLogin") -> DataFrame:
    """Accounts whose only counted logins in the lookback are token logins."""
    per_email = (
        signals.counted_logins(events, policy, as_of)
        .groupBy("email")
        .agg(
            F.count_if(F.col("action_name") != F.lit(token_action)).alias("other"),
            F.count_distinct("event_id").alias("token_logins"),
            F.max("event_time").alias("last_token_login"),
        )
        .where(F.col("other") == 0)
    )
    return roster.select("email", "user_id").join(per_email, "email").select(
        "email", "user_id", "token_logins", "last_token_login"
    )


def failed_login_only_users(roster: DataFrame, events: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Accounts that tried to sign in during the lookback but never succeeded."""
    attempts = events.where(
        signals.in_lookback(policy, as_of) & signals.in_service(policy) & signals.is_login(policy)
    )
    failed = F.col("status_code").isNotNull() & (F.col("status_code") != F.lit(policy.success_status))
    per_email = (
        attempts.groupBy(F.lower("actor_email").alias("email"))
        .agg(
            F.count_if(signals.succeeded(policy)).alias("ok"),
            F.count_distinct(F.when(failed, F.col("event_id"))).alias("failed_attempts"),
            F.max(F.when(failed, F.col("event_time"))).alias("last_failed_at"),
            sorted_distinct(F.when(failed, F.col("status_code"))).alias("statuses"),
        )
        .where((F.col("ok") == 0) & (F.col("failed_attempts") > 0))
    )
    return roster.select("email", "user_id").join(per_email, "email").select(
        "email", "user_id", "failed_attempts", "last_failed_at", "statuses"
    )


def never_active_accounts(roster: DataFrame, events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Roster accounts that are never the actor of any event, in any service, at any time."""
    actors = events.where(F.col("actor_email").isNotNull()).select(F.lower("actor_email").alias("email")).distinct()
    onboarded = signals.first_provisioning(events, policy)
    return (
        roster.select("email", "user_id")
        .join(actors, "email", "left_anti")
        .join(onboarded, "email", "left")
        .select("email", "user_id", "onboarded_ts")
    )


def unmatched_actors(roster: DataFrame, directory: DataFrame, events: DataFrame, as_of: dt.date,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Actors with counted logins in the lookback whose email is on no roster row, with
    what the directory says about them: disabled, unset or absent."""
    logins = (
        signals.counted_logins(events, policy, as_of)
        .groupBy("email")
        .agg(F.count_distinct("event_id").alias("logins"), F.max("event_time").alias("last_login_ts"))
    )
    state = (
        directory.where(F.col("userName").isNotNull())
        .groupBy(F.lower("userName").alias("email"))
        .agg(
            F.count_if(F.col("active") == F.lit(False)).alias("n_false"),
            F.count_if(F.col("active").isNull()).alias("n_null"),
        )
    )
    directory_state = (
        F.when(F.col("n_false") > 0, F.lit("disabled"))
        .when(F.col("n_null") > 0, F.lit("unset"))
        .otherwise(F.lit("absent"))
    )
    return (
        logins.join(roster.select("email"), "email", "left_anti")
        .join(state, "email", "left")
        .select("email", "logins", "last_login_ts", directory_state.alias("directory_state"))
    )


def readded_accounts(roster: DataFrame, events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Accounts provisioned at least twice, with the first and latest provisioning."""
    per_email = (
        signals.provisioning_events(events, policy)
        .groupBy("email")
        .agg(
            F.count_distinct("event_id").alias("provisioning_events"),
            F.min("event_time").alias("first_ts"),
            F.max("event_time").alias("last_ts"),
        )
        .where(F.col("provisioning_events") >= 2)
    )
    return roster.select("email", "user_id").join(per_email, "email").select(
        "email",
        "user_id",
        "provisioning_events",
        "first_ts",
        "last_ts",
        F.datediff(utc_date("last_ts"), utc_date("first_ts")).alias("days_between"),
    )


def provisioning_without_account(directory: DataFrame, events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Humans successfully provisioned at account level who are in no directory row."""
    adds = (
        signals.provisioning_events(events, policy)
        .where(signals.succeeded(policy))
        .groupBy("email")
        .agg(
            F.count_distinct("event_id").alias("adds"),
            F.min("event_time").alias("first_added"),
            F.max("event_time").alias("last_added"),
        )
    )
    names = directory.where(F.col("userName").isNotNull()).select(F.lower("userName").alias("email"))
    return adds.join(names, "email", "left_anti")


def dormancy_by_domain(activity: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Roster and flagged accounts per email domain ('' when the email has no '@')."""
    flagged = F.col("days_inactive") >= F.lit(policy.inactivity_days)
    return (
        activity.groupBy(email_domain("email").alias("domain"))
        .agg(F.count(F.lit(1)).alias("roster_users"), F.count_if(flagged).alias("flagged_users"))
        .withColumn("flagged_share", F.col("flagged_users") / F.col("roster_users"))
    )


def dormancy_by_group(activity_with_groups: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Roster members, flagged members and flagged never-logged-in members per group.

    Input: user activity with a `groups` array per roster row; a group repeated within
    one row counts once and rows without groups drop out."""
    flagged = F.col("days_inactive") >= F.lit(policy.inactivity_days)
    return (
        activity_with_groups.select(
            F.explode(F.array_distinct("groups")).alias("group_name"), flagged.alias("flagged"), "never_logged_in"
        )
        .groupBy("group_name")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_if("flagged").alias("flagged"),
            F.count_if(F.col("flagged") & F.col("never_logged_in")).alias("never_logged_in"),
        )
    )


def workspace_dormancy(roster: DataFrame, events: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Enabled accounts' workspace access that has gone unused: per roster row and workspace
    (not account level) with a counted login, the latest one, kept when it is at least the
    threshold before the review date."""
    per_workspace = (
        signals.counted_logins(events, policy, None)
        .where(F.col("workspace_id") != F.lit(policy.account_workspace))
        .groupBy("email", "workspace_id")
        .agg(F.max("event_time").alias("last_workspace_login"))
    )
    days = days_from("last_workspace_login", as_of)
    return (
        roster.select("email", "user_id")
        .join(per_workspace, "email")
        .select("email", "user_id", "workspace_id", "last_workspace_login", days.alias("days_since_login"))
        .where(F.col("days_since_login") >= F.lit(policy.inactivity_days))
    )


def dormant_service_principals(events: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Non-human actors (no '@') whose latest event of any kind is at least the threshold
    before the review date, with their history size."""
    return (
        service_principal_activity(events, as_of, policy)
        .where(F.col("days_since_last") >= F.lit(policy.inactivity_days))
        .select("actor", "events", "last_seen", "days_since_last")
    )
