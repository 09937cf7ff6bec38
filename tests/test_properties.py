"""Invariants of the detection over the landed sf0.01 tables, and plan shape checks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from idlescope.operators import detection, signals
from idlescope.plans.review import Review
from idlescope.policy import Policy


@pytest.fixture(scope="module")
def review(spark, sf001):
    return Review.open(spark, sf001)


def _candidate_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_copies_and_case_do_not_change_candidates(review):
    events = review.events()
    base = _candidate_rows(review.candidates())
    doubled = events.unionByName(events)
    assert _candidate_rows(review.candidates(events=doubled)) == base
    shouted = events.withColumn("actor_email", F.upper("actor_email")).withColumn(
        "target_user_name", F.upper("target_user_name")
    )
    assert _candidate_rows(review.candidates(events=shouted)) == base


def test_raising_the_threshold_never_adds_a_candidate(review):
    previous = None
    for threshold in (60, 90, 95, 99):
        policy = Policy(inactivity_days=threshold, lookback_days=100)
        ids = {r["user_id"] for r in review.with_policy(policy).candidates().select("user_id").collect()}
        if previous is not None:
            assert ids <= previous
        previous = ids


def test_recent_counted_login_is_never_flagged(review):
    logins = signals.last_login(review.events(), review.as_of, review.policy)
    recent = logins.where(F.col("last_login_ts") >= F.lit(dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)))
    flagged = review.candidates().join(recent, "email", "left_semi")
    assert flagged.count() == 0


def test_activity_has_one_row_per_roster_row(review):
    assert review.activity().count() == review.roster().count()
    assert review.activity().select("user_id").distinct().count() == review.roster().count()


def test_targets_never_hold_a_safelisted_email(review):
    from idlescope.operators import actions

    safe = {r[0] for r in review.table("safelist_entries").select(F.lower("email")).collect()}
    targets = actions.deactivation_targets(review.candidates(), review.table("safelist_entries"))
    assert not ({r["email"] for r in targets.collect()} & safe)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_login_scan_is_pruned_and_stays_in_the_jvm(review):
    logins = signals.last_login(review.events(), review.as_of, review.policy)
    plan = _plan(logins)
    assert "PushedFilters" in plan and "event_date" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("request_params" not in line for line in read_schema)
    candidates = detection.inactive_candidates(review.roster(), review.events(), review.as_of)
    text = _plan(candidates)
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_publishing_twice_keeps_only_the_second_result(spark, review):
    from idlescope.plans.publish import publish

    publish(spark.createDataFrame([(1,), (2,)], "x INT"), "twice", "tests")
    stored = publish(spark.createDataFrame([(3,)], "x INT"), "twice", "tests")
    assert [r["x"] for r in stored.collect()] == [3]
