"""Per-account activity signals read from flat audit events.

Each signal is a grouped min or max, so Spark combines it map-side before the shuffle:
a very busy actor (one automation account can own a tenth of the log) costs one partial
row per task, not a hot partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlescope.functions.columns import is_human
from idlescope.policy import DEFAULT_POLICY, Policy


def in_service(policy: Policy) -> Column:
    return F.col("service_name") == F.lit(policy.service)


def is_login(policy: Policy) -> Column:
    return F.col("action_name").isin(list(policy.login_actions))


def is_provisioning(policy: Policy) -> Column:
    return F.col("action_name").isin(list(policy.provisioning_actions))


def succeeded(policy: Policy) -> Column:
    return F.col("status_code") == F.lit(policy.success_status)


def in_lookback(policy: Policy, as_of: dt.date) -> Column:
    """Inclusive lower bound on event_date, no upper bound (later events still count).

    A bare comparison of the date column with a date literal, so the scan prunes
    date partitions and row groups."""
    return F.col("event_date") >= F.lit(policy.lookback_start(as_of))


def counted_logins(events: DataFrame, policy: Policy, as_of: dt.date | None) -> DataFrame:
    """Successful login events of human actors, inside the lookback when as_of is given.

    Any workspace counts. Adds `email`, the lower-cased actor email (no trimming).
    """
    cond = in_service(policy) & is_login(policy) & succeeded(policy) & is_human("actor_email")
    if as_of is not None:
        cond = in_lookback(policy, as_of) & cond
    return events.where(cond).withColumn("email", F.lower("actor_email"))


def provisioning_events(events: DataFrame, policy: Policy) -> DataFrame:
    """Account-level provisioning events of human targets, any status, all history.

    Adds `email`, the lower-cased target user name (no trimming)."""
    cond = (
        in_service(policy)
        & is_provisioning(policy)
        & (F.col("workspace_id") == F.lit(policy.account_workspace))
        & is_human("target_user_name")
    )
    return events.where(cond).withColumn("email", F.lower("target_user_name"))


def audit_floor(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row: the earliest event of the audited service, whatever its action, status,
    workspace or actor; null on an empty log. The last-resort baseline."""
    return events.where(in_service(policy)).agg(F.min("event_time").alias("audit_start_ts"))


def first_provisioning(events: DataFrame, policy: Policy = DEFAULT_POLICY, latest: bool = False) -> DataFrame:
    """Onboarding time per human account: the earliest account-level provisioning event.

    With latest=True the latest event is used instead, so a removed and re-added account
    is baselined on its re-add."""
    agg = F.max if latest else F.min
    return provisioning_events(events, policy).groupBy("email").agg(agg("event_time").alias("onboarded_ts"))


def last_login(events: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Latest successful login per human actor inside the lookback window."""
    return counted_logins(events, policy, as_of).groupBy("email").agg(F.max("event_time").alias("last_login_ts"))


def hr_start(hr: DataFrame) -> DataFrame:
    """Earliest HR start per lower-cased (untrimmed) work email; null emails are ignored."""
    return (
        hr.where(F.col("work_email").isNotNull())
        .groupBy(F.lower("work_email").alias("email"))
        .agg(F.min("hire_ts").alias("hr_start_ts"))
    )
