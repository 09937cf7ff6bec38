"""Catalog tables: whole and readable whatever happens to the runs that replace them."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from idlescope import Policy
from idlescope.__main__ import changed_policy, find_job
from idlescope.plans import action_jobs, detection_jobs, publish


def _counts(df):
    return {row["table_name"]: row["row_count"] for row in df.collect()}


def _rows(spark, table):
    return sorted(tuple(row) for row in spark.table(table).collect())


def test_review_fills_three_tables(spark, sf001):
    counts = _counts(action_jobs.catalog_review(spark, sf001, schema="review_a"))
    assert counts == {"users": detection_jobs.roster_refresh(spark, sf001).count(),
                      "inactive_candidates": detection_jobs.inactivity_detection(spark, sf001).count(), "deactivation_plan": 1}
    before = {name: _rows(spark, f"review_a.{name}") for name in counts}
    assert _counts(action_jobs.catalog_review(spark, sf001, schema="review_a")) == counts
    assert {name: _rows(spark, f"review_a.{name}") for name in counts} == before
    trial = spark.table("review_a.deactivation_plan").first()
    assert trial["mode"] == "dry_run"

    # Every setting counts: another threshold, no trial, changes to be applied, one more safe account.
    longer = Policy(inactivity_days=200, lookback_days=210)
    full = _counts(action_jobs.catalog_review(spark, sf001, dt.date(2025, 12, 1), longer, dry_run=False, test_one=False, schema="review_a"))
    one = spark.table("review_a.deactivation_plan").agg(F.min("email"), F.count_if(F.col("mode") == "apply")).first()
    assert full["inactive_candidates"] < counts["inactive_candidates"] and one[1] == full["deactivation_plan"] > 1
    safe = _counts(action_jobs.catalog_review(spark, sf001, dt.date(2025, 12, 1), longer, False, False, (one[0],), "review_a"))
    assert safe["deactivation_plan"] < full["deactivation_plan"]


def test_unsound_settings_write_nothing(spark, sf001):
    with pytest.raises(ValueError, match="lookback"):
        action_jobs.catalog_review(spark, sf001, policy=Policy(inactivity_days=90, lookback_days=90), schema="never")
    assert not spark.catalog.databaseExists("never")


def test_failed_run_changes_no_table(spark, sf001, monkeypatch):
    action_jobs.catalog_review(spark, sf001, schema="review_b")
    before = {name: _rows(spark, f"review_b.{name}") for name in ("users", "inactive_candidates", "deactivation_plan")}

    monkeypatch.setattr(action_jobs.actions, "deactivation_plan", lambda targets, **settings: (
        spark.table("review_b.deactivation_plan").withColumn("mode", F.raise_error(F.lit("stopped half-way")).cast("string"))))
    with pytest.raises(Exception, match="stopped half-way"):
        action_jobs.catalog_review(spark, sf001, policy=Policy(inactivity_days=20), schema="review_b")
    assert {name: _rows(spark, f"review_b.{name}") for name in before} == before


def test_readers_and_overlapping_writers(spark):
    first = publish.publish_to_catalog(spark.range(3), "shared.numbers")
    began = spark.table("shared.numbers")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: publish.publish_to_catalog(spark.range(n), "shared.numbers"), range(10, 18)))
    assert first.count() == began.count() == 3
    assert spark.table("shared.numbers").count() in range(10, 18)
    assert publish.publish_to_catalog(spark.table("shared.numbers").limit(2), "shared.numbers").count() == 2
    with pytest.raises(ValueError, match="other columns"):
        publish.publish_to_catalog(spark.range(2).withColumn("more", F.lit(1)), "shared.numbers")
    assert spark.table("shared.numbers").count() == 2


def test_interrupted_between_tables(spark):
    folders = {f"halves.{name}": publish.store_for_catalog(spark.range(2), f"halves.{name}") for name in ("a", "b")}
    publish.replace_catalog_tables(spark, folders)
    later = {table: publish.store_for_catalog(spark.range(5), table) for table in folders}
    publish.replace_catalog_tables(spark, {"halves.a": later["halves.a"]})  # and then the run is stopped
    assert [spark.table(table).count() for table in folders] == [5, 2]


def test_jobs_and_policies_are_found_by_name():
    assert find_job("catalog_review") is action_jobs.catalog_review
    assert find_job("policy_change_impact").__name__ == "policy_change_impact"
    changed = changed_policy(Policy(), {"inactivity-days": "60", "login_actions": "login,samlLogin"})
    assert changed == Policy(inactivity_days=60, login_actions=("login", "samlLogin"))
