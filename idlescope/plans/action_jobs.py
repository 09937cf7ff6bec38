"""Deactivation planning jobs and the end-to-end review run.

These jobs write plan tables and never change the directory: an external applier sends
the planned requests, and the read-back job checks them against a later export.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idlescope.functions.columns import evidence_basis, literal_rows
from idlescope.operators import actions, coverage, detection, roster as ros, typos
from idlescope.plans import detection_jobs
from idlescope.plans.publish import publish, replace_catalog_tables, store_for_catalog, table_location
from idlescope.plans.review import Review
from idlescope.plans.tables import merge_events
from idlescope.policy import DEFAULT_POLICY, Policy

log = logging.getLogger(__name__)


def _targets(r: Review, safelist: Sequence[str] = (), candidates: DataFrame | None = None) -> DataFrame:
    entries = r.table("safelist_entries").select("email")
    if safelist:
        entries = entries.union(literal_rows(r.spark, "email", list(safelist), "string"))
    return actions.deactivation_targets(r.candidates() if candidates is None else candidates, entries)


def deactivation_targets(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                         policy: Policy = DEFAULT_POLICY, safelist: Sequence[str] = ()) -> DataFrame:
    """Candidates whose email matches no lower-cased safelist entry, nor any of `safelist`."""
    return _targets(Review.open(spark, tables_dir, as_of, policy), safelist)


def canary_target(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The single trial account: the first target in trial order (at most one row)."""
    return actions.canary_target(_targets(Review.open(spark, tables_dir, as_of, policy)))


def roster_from_scim_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows from the landed SCIM pages, without publishing."""
    return ros.roster_from_scim_pages(Review(spark, tables_dir).table("scim_user_pages"))


def deactivation_dry_run(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Plan the single trial deactivation in dry-run mode, after the safelist; writes the plan."""
    r = Review.open(spark, tables_dir, as_of, policy)
    plan = actions.deactivation_plan(_targets(r), dry_run=True, test_one=True)
    return publish(plan, "deactivation_plan_trial", r.namespace)


def deactivation_full_plan(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Plan deactivation of every non-safelisted candidate in apply mode; writes the plan."""
    r = Review.open(spark, tables_dir, as_of, policy)
    plan = actions.deactivation_plan(_targets(r), dry_run=False, test_one=False)
    return publish(plan, "deactivation_plan", r.namespace)


def deactivation_readback(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Classify each planned deactivation against the later directory export; writes the outcomes."""
    r = Review.open(spark, tables_dir, as_of, policy)
    plan = actions.deactivation_plan(_targets(r), dry_run=False, test_one=False)
    return publish(actions.deactivation_readback(plan, r.table("directory_recheck")), "deactivation_outcomes", r.namespace)


def reactivation_plan(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Plan re-enabling every account whose deactivation was confirmed, in dry-run mode."""
    r = Review.open(spark, tables_dir, as_of, policy)
    plan = actions.deactivation_plan(_targets(r), dry_run=False, test_one=False)
    readback = actions.deactivation_readback(plan, r.table("directory_recheck"))
    return publish(actions.reactivation_plan(readback, dry_run=True), "reactivation_plan", r.namespace)


def deactivation_waves(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Split the targets into a trial account and waves doubling in size; writes the wave plan."""
    r = Review.open(spark, tables_dir, as_of, policy)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return publish(actions.deactivation_waves(_targets(r), ranges=ranges), "deactivation_waves", r.namespace)


def safelisted_candidates(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Flagged accounts the safelist protects, with the recorded reasons."""
    r = Review.open(spark, tables_dir, as_of, policy)
    return actions.protected_candidates(r.candidates(), r.table("safelist_entries"))


def candidate_spot_check_sample(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                                policy: Policy = DEFAULT_POLICY, per_basis: int = 25, seed: int = 17) -> DataFrame:
    """A repeatable random sample of up to `per_basis` candidates per evidence basis for
    manual confirmation.

    Each candidate gets a pseudo-random key hashed from its user_id and the seed, so the
    same seed and inputs give the same sample however the data is partitioned. The
    row_number filter lets Spark keep only the top rows of each basis in every task
    before the shuffle (a partial window group limit), so a basis holding most
    candidates never gathers in one task.
    """
    r = Review.open(spark, tables_dir, as_of, policy)
    keyed = r.candidates().withColumn("basis", evidence_basis()).withColumn(
        "_key", F.xxhash64("user_id", F.lit(seed))
    )
    pick = F.row_number().over(Window.partitionBy("basis").orderBy("_key", "user_id"))
    return keyed.withColumn("_pick", pick).where(F.col("_pick") <= per_basis).select(
        "basis", "email", "user_id", "last_login_ts", "onboarded_ts", "days_inactive"
    )


# -- roster from landed pages ------------------------------------------------------------------


def roster_refresh_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the roster from landed SCIM pages, list the pages that contributed nothing,
    replace the roster table and log its size."""
    r = Review(spark, tables_dir)
    pages = r.table("scim_user_pages")
    problems = publish(ros.page_problems(pages), "scim_page_problems", r.namespace)
    stored = publish(ros.roster_from_scim_pages(pages), "roster", r.namespace)
    log.info("roster rows: %d; pages without users: %d", stored.count(), problems.count())
    return stored


def roster_count_check(spark: SparkSession, tables_dir: str, expected_total: int | Column | None = None) -> DataFrame:
    """Compare the paged roster's size with the expected account total; by default the
    number of enabled accounts in the directory export."""
    r = Review(spark, tables_dir)
    if expected_total is None:
        expected_total = r.roster().agg(F.count(F.lit(1))).scalar()
    return ros.roster_count_check(ros.roster_from_scim_pages(r.table("scim_user_pages")), expected_total)


def roster_page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which positions of the paged directory listing are missing, and which landed more than once."""
    return coverage.page_coverage(Review(spark, tables_dir).table("scim_user_pages"))


def safelist_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled accounts that a misspelt safelist entry was probably meant to protect."""
    r = Review(spark, tables_dir)
    return typos.safelist_typos(r.roster(), r.table("safelist_entries"))


def publish_checked_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the roster only when the export has no null names and no repeated ids."""
    return detection_jobs.roster_refresh(spark, tables_dir, checked=True)


# -- the whole review ----------------------------------------------------------------------------


def dormancy_run(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                 policy: Policy = DEFAULT_POLICY, dry_run: bool = True, test_one: bool = True,
                 safelist: Sequence[str] = ()) -> DataFrame:
    """Run a full review end to end and return one row of headline counts.

    Validates the policy before reading, publishes the roster, the candidates and the plan
    (each replacing the previous run's table), applies nothing, and counts from the
    stored tables so the detection plan runs once.
    """
    r = Review.open(spark, tables_dir, as_of, policy)
    roster = publish(r.roster(), "roster", r.namespace)
    candidates = publish(r.candidates(), "inactive_candidates", r.namespace)
    targets = publish(_targets(r, safelist, candidates), "deactivation_targets", r.namespace)
    plan = publish(actions.deactivation_plan(targets, dry_run=dry_run, test_one=test_one), "deactivation_plan_run", r.namespace)

    def count(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1))).scalar()

    flagged, n_targets = count(candidates), count(targets)
    return roster.agg(F.count(F.lit(1)).alias("active_users")).select(
        "active_users",
        flagged.alias("flagged_users"),
        (flagged - n_targets).alias("protected_users"),
        n_targets.alias("targets"),
        count(plan).alias("planned_changes"),
    )


def catalog_review(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY,
                   dry_run: bool = True, test_one: bool = True, safelist: Sequence[str] = (),
                   schema: str = "dormancy_review") -> DataFrame:
    """Run a review with the operator's settings and replace the tables users, inactive_candidates
    and deactivation_plan of a catalog schema; returns how many rows each holds now.

    Unsound settings are refused before anything is written. All three tables are stored completely
    before the first one changes, each builds on the stored rows of the one before, and readers see
    either the earlier or the new rows of a table, also when runs fail or overlap. Earlier versions
    stay in the schema's folder until the table's owner removes them."""
    r = Review.open(spark, tables_dir, as_of, policy)
    folders = {}

    def store(name: str, rows: DataFrame) -> DataFrame:
        folders[f"{schema}.{name}"] = folder = store_for_catalog(rows, f"{schema}.{name}")
        return spark.read.parquet(folder)

    users = store("users", r.roster())
    candidates = store("inactive_candidates", detection.inactive_candidates(users, r.events(), r.as_of, policy))
    store("deactivation_plan", actions.deactivation_plan(_targets(r, safelist, candidates), dry_run=dry_run, test_one=test_one))
    replace_catalog_tables(spark, folders)
    counts = [spark.table(table).agg(F.lit(table.rpartition(".")[2]).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for table in folders]
    return reduce(DataFrame.unionByName, counts)


# -- around a deactivation round -------------------------------------------------------------------


def dormancy_notices(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                     policy: Policy = DEFAULT_POLICY, notice_days: int = 14) -> DataFrame:
    """Accounts that will be flagged within `notice_days` unless their owners log in, without
    safelisted ones. Notices are stored; later runs add none for the same account and date."""
    r = Review.open(spark, tables_dir, as_of, policy)
    left = F.lit(policy.inactivity_days) - F.col("days_inactive")
    soon = r.activity().where((left > 0) & (left <= notice_days))
    soon = soon.join(actions.safelisted_emails(r.table("safelist_entries")), "email", "left_anti")
    due = soon.select("email", "user_id", "last_login_ts", "days_inactive", F.date_add(F.lit(r.as_of), left).alias("flagged_on"))
    notices = publish(due, "dormancy_notices_latest", r.namespace)
    keyed = notices.withColumn("notice", F.concat_ws("|", "user_id", "flagged_on"))
    keyed = keyed.withColumn("event_time", F.timestamp_seconds(F.unix_date("flagged_on") * 86_400))
    merge_events(keyed, table_location(spark, "dormancy_notices", r.namespace), key="notice", read_back=False)
    return notices


def compliance_record(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Where every directory account stood in a review, and whether the later export agrees.

    Each review date has a record of its own; a rerun replaces only that."""
    r = Review.open(spark, tables_dir, as_of, policy)
    safe = actions.safelisted_emails(r.table("safelist_entries")).withColumn("safe", F.lit(True))
    flagged = F.col("days_inactive") >= policy.inactivity_days
    standing = F.when(flagged & F.col("safe").isNull(), "target").when(flagged, "protected").otherwise("active")
    reviewed = r.activity().join(safe, "email", "left").select(F.col("user_id").alias("id"), standing.alias("standing"), "days_inactive")
    later = r.table("directory_recheck").select("id", F.col("active").alias("active_after"))
    joined = r.directory().select("id", "userName").join(reviewed, "id", "left").join(later, "id", "left").na.fill("not_on_roster", ["standing"])
    finding = (
        F.when(F.col("active_after").isNull(), "unknown")
        .when((F.col("standing") == "target") & F.col("active_after"), "overdue")
        .when(F.col("standing").isin("active", "protected") & ~F.col("active_after"), "unplanned")
        .when((F.col("standing") == "not_on_roster") & F.col("active_after"), "unreviewed")
        .otherwise("ok")
    )
    record = joined.select(F.col("id").alias("user_id"), F.col("userName").alias("user_name"), "standing", "days_inactive", "active_after", finding.alias("finding"))
    return publish(record, f"compliance_record/{r.as_of.isoformat()}", r.namespace)
