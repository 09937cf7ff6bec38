"""Dating each account's last activity and flagging the idle ones.

    effective_last_activity = latest counted login inside the lookback
                              else onboarding (earliest account-level provisioning)
                              else [an external start date, when one is supplied]
                              else the start of the audit history (the floor)
    days_inactive           = calendar days (UTC) from that time to the review date
    flagged                 = days_inactive >= policy.inactivity_days

The fallback is by priority, not recency: a login 95 days ago wins over a re-add 5 days
ago. `never_logged_in` means "no counted login inside the lookback"; an older login is
not seen, so its owner falls back to onboarding or the floor.

Plan shape: the signals are aggregated before the joins, so each join side holds one row
per email and never multiplies roster rows. The joins are equi-joins on `email`; Spark
picks broadcast or sort-merge from measured sizes (adaptive execution re-plans at run
time), and nothing here is forced to broadcast because the signals grow with the number
of accounts. The floor is an uncorrelated scalar subquery, computed once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.functions.columns import days_from, utc_midnight
from idlescope.operators import signals
from idlescope.policy import DEFAULT_POLICY, Policy

CANDIDATE_COLUMNS = (
    "email",
    "user_id",
    "last_login_ts",
    "onboarded_ts",
    "never_logged_in",
    "effective_last_activity",
    "days_inactive",
)


def user_activity(
    roster: DataFrame,
    events: DataFrame,
    as_of: dt.date,
    policy: Policy = DEFAULT_POLICY,
    *,
    external_starts: DataFrame | None = None,
    latest_provisioning: bool = False,
) -> DataFrame:
    """One row per roster row with its signals, effective last activity and idle days.

    roster: (email, user_id), plus any columns to carry through (appended at the end).
    events: flat audit events (see idlescope.sources.audit).
    external_starts: optional (email, hr_start_ts), ranked after audit onboarding and
        before the floor; onboarded_ts keeps the audit value only.
    latest_provisioning: baseline re-added accounts on their latest provisioning event.
    """
    policy.validate()
    logins = signals.last_login(events, as_of, policy)
    onboarded = signals.first_provisioning(events, policy, latest=latest_provisioning)
    return activity_from_signals(roster, logins, onboarded, signals.audit_floor(events, policy), as_of, external_starts)


def activity_from_signals(
    roster: DataFrame,
    logins: DataFrame,
    onboarded: DataFrame,
    audit_floor: DataFrame,
    as_of: dt.date,
    external_starts: DataFrame | None = None,
) -> DataFrame:
    """user_activity() from signals that are at hand: (email, last_login_ts), (email, onboarded_ts)
    and the one-row audit floor."""
    floor = audit_floor.scalar()
    extra = [c for c in roster.columns if c not in ("email", "user_id")]
    joined = roster.join(logins, "email", "left").join(onboarded, "email", "left")
    fallbacks = [F.col("last_login_ts"), F.col("onboarded_ts")]
    if external_starts is not None:
        joined = joined.join(external_starts.select("email", "hr_start_ts"), "email", "left")
        fallbacks.append(F.col("hr_start_ts"))
    fallbacks.append(floor)

    return joined.select(
        "email",
        "user_id",
        "last_login_ts",
        "onboarded_ts",
        F.col("last_login_ts").isNull().alias("never_logged_in"),
        F.coalesce(*fallbacks).alias("effective_last_activity"),
        *extra,
    ).select(*CANDIDATE_COLUMNS[:-1], days_from("effective_last_activity", as_of).alias("days_inactive"), *extra)


def inactive_candidates(
    roster: DataFrame,
    events: DataFrame,
    as_of: dt.date,
    policy: Policy = DEFAULT_POLICY,
    **options,
) -> DataFrame:
    """Roster rows idle for at least the threshold (inclusive). Safelisted accounts stay:
    they are removed only when deactivations are planned."""
    activity = user_activity(roster, events, as_of, policy, **options)
    return activity.where(F.col("days_inactive") >= F.lit(policy.inactivity_days))


def before(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """Only events before 00:00 UTC of a date: the log as it stood on that day, for
    back-dated runs (the review date alone does not hide later events).

    The cut is on event_time, not event_date, because a delivered row's date can disagree
    with its time; Parquet min/max statistics still skip row groups wholly after it."""
    return events.where(F.col("event_time") < utc_midnight(cutoff))
