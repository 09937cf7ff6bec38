"""Review, activity, quality and HR report jobs.

Each job takes (spark, tables_dir) and optional settings, and returns a DataFrame.
`as_of` defaults to the day the directory export was taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlescope.operators import activity as act
from idlescope.operators import approx, detection, hr, quality, review as rev, roster as ros, shifts, signals
from idlescope.plans.publish import publish
from idlescope.plans.review import Review
from idlescope.policy import DEFAULT_POLICY, Policy


# -- review checks ---------------------------------------------------------------------------


def action_discovery(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Profile the service's actions so an operator can confirm login and provisioning names."""
    return rev.action_profile(Review(spark, tables_dir, policy=policy).events(), policy)


def action_coverage(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Label every observed or configured action as login, provisioning or unclassified."""
    return rev.action_coverage(Review(spark, tables_dir, policy=policy).events(), policy)


def audit_span_check(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Whether the audit history reaches back far enough for the threshold to be provable."""
    r = Review.open(spark, tables_dir, as_of, policy)
    return rev.audit_span_check(r.events(), r.as_of, policy)


def candidate_validation(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Never-logged-in candidates resting on an onboarding event versus the floor."""
    return rev.baseline_summary(Review.open(spark, tables_dir, as_of, policy).candidates())


def uncounted_activity(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Flagged accounts recently active through actions the login list does not count."""
    r = Review.open(spark, tables_dir, as_of, policy)
    return rev.uncounted_activity(r.candidates(), r.events(), r.as_of, policy)


def days_inactive_distribution(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Roster accounts by evidence basis and 30-day idle bucket."""
    return rev.days_inactive_distribution(Review.open(spark, tables_dir, as_of, policy).activity())


def threshold_sensitivity(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Flag counts under thresholds of 30, 60, 90, 180 and 270 days (lookback +10)."""
    r = Review.open(spark, tables_dir, as_of, policy)
    return rev.threshold_sensitivity(r.roster(), r.events(), r.as_of, policy=policy)


def dormancy_by_domain(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Roster and flagged accounts per email domain."""
    return act.dormancy_by_domain(Review.open(spark, tables_dir, as_of, policy).activity(), policy)


def dormancy_by_group(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Roster, flagged and flagged never-logged-in members per directory group."""
    r = Review.open(spark, tables_dir, as_of, policy)
    roster = r.directory().where(F.col("active") & F.col("userName").isNotNull()).select(
        F.lower("userName").alias("email"), F.col("id").alias("user_id"), "groups"
    )
    activity = detection.user_activity(roster, r.events(), r.as_of, policy)
    return act.dormancy_by_group(activity, policy)


# -- sign-in activity ----------------------------------------------------------------------------


def daily_active_users(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct human accounts with a successful login per day."""
    return act.daily_active_users(Review(spark, tables_dir, policy=policy).events(), policy)


def monthly_active_users(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct human accounts with a successful login per calendar month."""
    return act.monthly_active_users(Review(spark, tables_dir, policy=policy).events(), policy)


def workspace_last_login(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Latest successful login per human actor and workspace, for workspace access cleanup."""
    return act.workspace_last_login(Review(spark, tables_dir, policy=policy).events(), policy)


def login_failure_trend(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Failed logins per day and status with the distinct accounts affected."""
    return act.login_failure_trend(Review(spark, tables_dir, policy=policy).events(), policy)


def top_actors(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The twenty busiest actors, which dominate every per-actor aggregation."""
    return act.top_actors(Review(spark, tables_dir).events(), n)


def service_principal_activity(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Activity of non-human actors, to spot dormant service principals."""
    r = Review.open(spark, tables_dir, as_of, policy)
    return act.service_principal_activity(r.events(), r.as_of, policy)


def api_only_users(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Accounts with no counted login that still made successful API calls in the lookback."""
    r = Review.open(spark, tables_dir, as_of, policy)
    return act.api_only_users(r.activity(), r.events(), r.as_of, policy)


def token_only_users(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Accounts whose only counted logins in the lookback are token logins."""
    r = Review.open(spark, tables_dir, as_of, policy)
    return act.token_only_users(r.roster(), r.events(), r.as_of, policy)


def failed_login_only_users(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Accounts that tried to sign in during the lookback but never succeeded."""
    r = Review.open(spark, tables_dir, as_of, policy)
    return act.failed_login_only_users(r.roster(), r.events(), r.as_of, policy)


def never_active_accounts(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Enabled accounts that never act in any audit event."""
    r = Review(spark, tables_dir, policy=policy)
    return act.never_active_accounts(r.roster(), r.events(), policy)


def unmatched_actors(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Actors still signing in who are on no roster row: disabled, unset or unknown."""
    r = Review.open(spark, tables_dir, as_of, policy)
    return act.unmatched_actors(r.roster(), r.directory(), r.events(), r.as_of, policy)


def readded_accounts(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Enabled accounts provisioned more than once."""
    r = Review(spark, tables_dir, policy=policy)
    return act.readded_accounts(r.roster(), r.events(), policy)


def provisioning_without_account(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Humans provisioned at account level who are no longer in the directory."""
    r = Review(spark, tables_dir, policy=policy)
    return act.provisioning_without_account(r.directory(), r.events(), policy)


# -- input quality -----------------------------------------------------------------------------------


def audit_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume, re-delivered copies and missing fields of the audit log."""
    return quality.audit_quality_report(Review(spark, tables_dir).audit())


def audit_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine audit events that are copied or lack fields the signals need.

    One shuffle on event_id yields the de-duplicated log (one copy per event, with its
    copy count and issues), which is published once; the quarantine table is then read
    from its three narrow columns. Returns the quarantine (event_id, copies, issues)."""
    r = Review(spark, tables_dir)
    clean = publish(quality.audit_event_issues(r.audit()), "audit_events_clean", r.namespace)
    return publish(quality.quarantined(clean), "audit_quarantine", r.namespace)


def directory_export_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts of the landed directory export, one row per check."""
    return ros.directory_export_validation(Review(spark, tables_dir).directory())


def safelist_hygiene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safelist entries with the formatting and coverage problems that stop them protecting anyone."""
    r = Review(spark, tables_dir)
    return quality.safelist_hygiene(r.table("safelist_entries"), r.directory(), r.roster())


def roster_case_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster emails held by more than one enabled account."""
    return ros.roster_case_duplicates(Review(spark, tables_dir).roster())


def directory_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose state changed between the export and the later re-check."""
    r = Review(spark, tables_dir)
    return ros.directory_changes(r.directory(), r.table("directory_recheck"))


# -- estimates ------------------------------------------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Estimated daily distinct active human accounts (HyperLogLog++, 1% standard error)."""
    return approx.approx_daily_active_users(Review(spark, tables_dir, policy=policy).events(), policy)


def approx_distinct_actors_by_action(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Estimated distinct actors per action of the audited service."""
    return approx.approx_distinct_actors_by_action(Review(spark, tables_dir, policy=policy).events(), policy)


def approx_days_inactive_quantiles(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of idle days across enabled accounts."""
    return approx.approx_days_inactive_quantiles(Review.open(spark, tables_dir, as_of, policy).activity())


# -- HR -------------------------------------------------------------------------------------------------


def hr_onboarding_gap(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Enabled accounts whose audit onboarding and HR start differ by more than 30 days."""
    r = Review(spark, tables_dir, policy=policy)
    return hr.hr_onboarding_gap(r.roster(), signals.first_provisioning(r.events(), policy), r.table("hr_starts"))


def leavers_still_active(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Enabled accounts whose owner has left according to HR, with their last counted login."""
    r = Review.open(spark, tables_dir, as_of, policy)
    return hr.leavers_still_active(r.activity(), r.table("hr_starts"), r.as_of)


def action_profile(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Events and time span of each action of the audited service, busiest first."""
    return rev.action_profile(Review(spark, tables_dir, policy=policy).events(), policy)


def baseline_summary(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Never-logged-in candidates split by onboarding evidence versus the floor."""
    return rev.baseline_summary(Review.open(spark, tables_dir, as_of, policy).candidates())


def workspace_dormancy(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Workspaces where an enabled account has not signed in for the threshold: access to
    remove before, or instead of, deactivating the account."""
    r = Review.open(spark, tables_dir, as_of, policy)
    return act.workspace_dormancy(r.roster(), r.events(), r.as_of, policy)


def dormant_service_principals(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Service principals idle for the threshold, which the person-only review never flags."""
    r = Review.open(spark, tables_dir, as_of, policy)
    return act.dormant_service_principals(r.events(), r.as_of, policy)


def action_shifts(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """When an account-service action appears, vanishes or changes its share of events, as when
    sign-ins move to an action that is not counted."""
    return shifts.action_shifts(Review(spark, tables_dir, policy=policy).events().where(signals.in_service(policy)))
