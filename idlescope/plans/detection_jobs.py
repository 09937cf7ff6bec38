"""Jobs of the core review: roster, signals, per-account activity and the candidate table.

Every job takes (spark, tables_dir) plus optional keyword settings and returns a DataFrame.
`as_of` defaults to the day the directory export was taken.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlescope.operators import detection, roster, signals
from idlescope.plans.publish import publish
from idlescope.plans.review import Review
from idlescope.policy import DEFAULT_POLICY, Policy

log = logging.getLogger(__name__)


def roster_refresh(spark: SparkSession, tables_dir: str, checked: bool = False) -> DataFrame:
    """Build the roster of enabled accounts from the directory export and replace the
    published roster table; logs the roster size.

    Accounts without a name are left out. With `checked`, an export that has any, or repeated
    ids, is refused and the published roster stays."""
    review = Review(spark, tables_dir)
    if checked:
        refuse_defective_export(review.directory())
    stored = publish(review.roster(), "roster", review.namespace)
    log.info("roster rows: %d", stored.count())
    return stored


def refuse_defective_export(directory: DataFrame) -> None:
    checks = roster.directory_export_validation(directory)
    blocking = checks.where(F.col("check_name").isin(list(roster.BLOCKING_DIRECTORY_CHECKS)) & (F.col("failing_rows") > 0)).collect()
    if blocking:
        raise ValueError("directory export rejected: " + ", ".join(f"{row['check_name']}={row['failing_rows']}" for row in blocking))


def audit_floor(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Start of the audited service's history: the baseline of accounts with no other signal."""
    review = Review(spark, tables_dir, policy=policy)
    return signals.audit_floor(review.events(), policy)


def first_provisioning(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Onboarding time of each human account from its earliest account-level provisioning."""
    review = Review(spark, tables_dir, policy=policy)
    return signals.first_provisioning(review.events(), policy)


def last_login(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Latest successful login of each human actor inside the lookback window."""
    review = Review.open(spark, tables_dir, as_of, policy)
    return signals.last_login(review.events(), review.as_of, policy)


def user_activity(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Every roster account with its last login, onboarding, effective last activity and idle days."""
    return Review.open(spark, tables_dir, as_of, policy).activity()


def inactivity_detection(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag enabled accounts idle for at least the threshold, never-logged-in ones included.

    Validates the policy first, publishes the roster, replaces the candidate table with
    the flagged rows, logs the candidate count and returns the stored candidates.
    """
    review = Review.open(spark, tables_dir, as_of, policy)
    stored = publish(review.roster(), "roster", review.namespace)
    candidates = publish(
        detection.inactive_candidates(stored, review.events(), review.as_of, policy),
        "inactive_candidates",
        review.namespace,
    )
    log.info("candidates flagged: %d", candidates.count())
    return candidates


def inactive_interactive_only(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Candidates when token sign-ins no longer count as activity (interactive logins only)."""
    review = Review.open(spark, tables_dir, as_of, policy.without_login_action("tokenLogin"))
    return review.candidates()


def inactive_external_onboarding(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Candidates using the HR start date as an extra baseline, ranked after audit onboarding
    and before the floor, for accounts provisioned before the audit history began."""
    review = Review.open(spark, tables_dir, as_of, policy)
    starts = signals.hr_start(review.table("hr_starts"))
    return review.candidates(external_starts=starts).select(*detection.CANDIDATE_COLUMNS)


def inactive_latest_provisioning(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Candidates baselining re-added accounts on their latest provisioning event."""
    return Review.open(spark, tables_dir, as_of, policy).candidates(latest_provisioning=True)


def run_counts(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """One row of headline counts: enabled accounts and flagged accounts (zero, not absent)."""
    review = Review.open(spark, tables_dir, as_of, policy)
    active = review.roster().agg(F.count(F.lit(1)).alias("active_users"))
    flagged = review.candidates().agg(F.count(F.lit(1)).alias("flagged_users"))
    return active.select("active_users", flagged.scalar().alias("flagged_users"))


def active_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled accounts of the directory export as (email, user_id), without publishing."""
    return Review(spark, tables_dir).roster()


def inactive_candidates(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The candidate rows of a review, computed without publishing any table."""
    return Review.open(spark, tables_dir, as_of, policy).candidates()
