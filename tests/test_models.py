"""Estimates within their stated error, and the open-ended jobs against brute force or
held-out checks."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from idlescope.operators import activity, approx, models
from idlescope.plans import action_jobs, report_jobs
from idlescope.plans import models as model_jobs
from idlescope.plans.review import Review
from idlescope.policy import Policy


@pytest.fixture(scope="module")
def review(spark, sf001):
    return Review.open(spark, sf001)


def test_approx_daily_active_users_within_five_percent(spark, sf001, review):
    est = {r[0]: r[1] for r in report_jobs.approx_daily_active_users(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in activity.daily_active_users(review.events()).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_distinct_actors_within_five_percent(spark, sf001, review):
    est = {r[0]: r[1] for r in report_jobs.approx_distinct_actors_by_action(spark, sf001).collect()}
    exact = {
        r[0]: r[1]
        for r in review.events()
        .where((F.col("service_name") == "accounts") & F.col("actor_email").isNotNull())
        .groupBy("action_name")
        .agg(F.count_distinct(F.lower("actor_email")))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_quantiles_within_rank_error(spark, sf001, review):
    values = sorted(r[0] for r in review.activity().where("days_inactive IS NOT NULL").select("days_inactive").collect())
    n = len(values)
    rows = report_jobs.approx_days_inactive_quantiles(spark, sf001).collect()
    assert [r["percentile"] for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        p, v = r["percentile"], r["days_inactive"]
        assert sum(1 for x in values if x <= v) >= (p - 0.01) * n
        assert sum(1 for x in values if x >= v) >= (1 - p - 0.01) * n


def test_quantiles_empty_input(spark):
    empty = spark.createDataFrame([], "days_inactive INT")
    assert approx.approx_days_inactive_quantiles(empty).count() == 0


def test_spot_check_sample(spark, sf001, review):
    first = action_jobs.candidate_spot_check_sample(spark, sf001, seed=5).collect()
    again = action_jobs.candidate_spot_check_sample(spark, sf001, seed=5).collect()
    assert sorted(tuple(r) for r in first) == sorted(tuple(r) for r in again)
    cands = {r["user_id"]: r for r in review.candidates().collect()}
    by_basis = {}
    for r in cands.values():
        basis = "login" if r["last_login_ts"] else "onboarding" if r["onboarded_ts"] else "floor"
        by_basis[basis] = by_basis.get(basis, 0) + 1
    got = {}
    for r in first:
        c = cands[r["user_id"]]
        assert (r["email"], r["days_inactive"], r["last_login_ts"], r["onboarded_ts"]) == (
            c["email"], c["days_inactive"], c["last_login_ts"], c["onboarded_ts"]
        )
        got[r["basis"]] = got.get(r["basis"], 0) + 1
    assert got == {b: min(25, n) for b, n in by_basis.items()}
    assert len({r["user_id"] for r in first}) == len(first)


def test_classifier_finds_a_held_out_login_action(spark, sf001):
    policy = Policy().without_login_action("samlLogin")
    rows = {r["action_name"]: r for r in model_jobs.login_action_classifier(spark, sf001, policy).collect()}
    assert rows["samlLogin"]["role"] == "unclassified"
    assert rows["samlLogin"]["suggest_as_login"]
    assert not rows["logout"]["suggest_as_login"]
    assert not rows["oidcTokenAuthorization"]["suggest_as_login"]


def test_login_scores_match_brute_force(spark):
    # Made-up logins of two accounts.
    def t(d, h):
        return dt.datetime(2025, 1, d, h, tzinfo=dt.timezone.utc)

    rows = [
        ("1", "a@x.com", t(1, 9), "10.0.0.1", "cli"),
        ("2", "a@x.com", t(1, 10), "10.0.0.2", "cli"),
        ("3", "a@x.com", t(2, 9), "10.0.0.1", "browser"),
        ("4", "a@x.com", t(30, 9), "10.0.0.9", "browser"),
        ("5", "b@x.com", t(5, 9), None, "cli"),
        ("6", "b@x.com", t(5, 11), "10.0.0.5", None),
    ]
    logins = spark.createDataFrame(
        rows, "event_id STRING, email STRING, event_time TIMESTAMP, source_ip_address STRING, user_agent STRING"
    )
    got = {r["event_id"]: r for r in models.score_logins(logins).collect()}
    pdf = pd.DataFrame(rows, columns=["event_id", "email", "t", "ip", "ua"])
    for _, row in pdf.iterrows():
        prior = pdf[(pdf.email == row.email) & (pdf.t < row.t)]
        new_ip = bool(len(prior)) and row.ip is not None and row.ip not in set(prior.ip)
        new_ua = bool(len(prior)) and row.ua is not None and row.ua not in set(prior.ua)
        same_day_before = prior[prior.t.dt.date == row.t.date()]
        days = [x.date() for x in prior.t if x.date() < row.t.date()]
        gap = (row.t.date() - max(days)).days if (len(same_day_before) == 0 and days) else 0
        score = round((2 * min(gap / 90, 1.0) + new_ip + new_ua) / 4, 4)
        r = got[row.event_id]
        assert (r["new_address"], r["new_client"], r["days_since_previous_login"]) == (new_ip, new_ua, gap)
        assert r["anomaly_score"] == pytest.approx(score)


def test_identities_match_union_find(spark):
    # Made-up directory, HR and audit identities.
    directory = spark.createDataFrame(
        [("1", "Ann@x.com"), ("2", "bob@x.com "), ("3", "carol.new@x.com"), ("4", "dan@x.com")],
        "id STRING, userName STRING",
    )
    hr = spark.createDataFrame(
        [(10, "ann@X.com"), (11, "BOB@x.com"), (12, "bob@x.com"), (13, None), (14, "carol.old@x.com")],
        "employee_id BIGINT, work_email STRING",
    )
    audit = spark.createDataFrame(
        [
            ("accounts", "add", "0", "admin@x.com", {"targetUserName": "carol.old@x.com", "targetUserId": "3"}),
            ("accounts", "login", "0", "Ann@x.com", {}),
            ("accounts", "login", "0", "eve@x.com", {}),
        ],
        "service_name STRING, action_name STRING, workspace_id STRING, actor STRING, request_params MAP<STRING, STRING>",
    ).select(
        "service_name", "action_name", "workspace_id", F.struct(F.col("actor").alias("email")).alias("user_identity"), "request_params"
    )
    records, edges = models.identity_edges(directory, hr, audit)
    got = models.resolve_identities(records, edges).collect()
    person = {(r["source"], r["record_key"]): r["person_id"] for r in got}
    groups = {}
    for key, pid in person.items():
        groups.setdefault(pid, set()).add(key)
    expected = [
        {("directory", "1"), ("hr", "10"), ("audit", "ann@x.com")},
        {("directory", "2"), ("hr", "11"), ("hr", "12")},
        {("directory", "3"), ("hr", "14")},
        {("directory", "4")},
        {("hr", "13")},
        {("audit", "eve@x.com")},
        {("audit", "admin@x.com")},
    ]
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


def test_forecast_beats_a_constant_rate_on_a_held_out_month(spark, sf001, review):
    horizon = 30
    train_dates = [dt.date(2025, m, 1) for m in range(2, 11)]
    held_out = [dt.date(2025, 11, 1)]
    roster, events = review.roster(), review.events()
    model = models.fit_forecast(models.forecast_training_rows(roster, events, train_dates, horizon))
    test_rows = models.forecast_training_rows(roster, events, held_out, horizon)
    scored = test_rows.join(F.broadcast(model), ["basis", "idle_bucket"], "left").fillna(0.0, subset=["rate"])
    base_rate = model.agg(F.sum(F.col("rate") * F.col("support")) / F.sum("support")).first()[0]
    brier, baseline = scored.agg(
        F.avg((F.col("rate") - F.col("label")) ** 2), F.avg((F.lit(base_rate) - F.col("label")) ** 2)
    ).first()
    assert brier < baseline
    probs = model_jobs.dormancy_forecast(spark, sf001).collect()
    assert probs and all(0.0 <= r["probability"] <= 1.0 for r in probs)
    assert all(r["probability"] == 0.0 for r in probs if r["days_inactive"] + horizon < 90)


def test_long_chains_are_one_component(spark):
    from idlescope.operators.components import connected_components

    links = spark.range(130).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(900, 901), (905, 905), (None, 3)], "a LONG, b LONG"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(131)}, 900: 900, 901: 900}
