"""Boundary cases of the detection rule on small hand-built logs.

All names, ids and events here are made up for the tests. The review date is 2024-01-31;
an unrelated event 365 days earlier sets the floor.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from idlescope.operators import actions, detection, review, roster
from idlescope.policy import Policy

AS_OF = dt.date(2024, 1, 31)
EVENT_SCHEMA = (
    "event_id STRING, workspace_id STRING, event_time TIMESTAMP, event_date DATE, service_name STRING, "
    "action_name STRING, actor_email STRING, target_user_name STRING, status_code INT"
)


def at(days_before: int, hour: int = 12, minute: int = 0) -> dt.datetime:
    day = AS_OF - dt.timedelta(days=days_before)
    return dt.datetime(day.year, day.month, day.day, hour, minute, tzinfo=dt.timezone.utc)


class Log:
    def __init__(self):
        self.rows = []

    def add(self, days, action, actor=None, target=None, status=200, service="accounts", ws="0", hour=12, minute=0):
        t = at(days, hour, minute)
        self.rows.append(
            (f"e{len(self.rows)}", ws, t, t.date(), service, action, actor, target, status)
        )
        return self


# One roster row per case: (name, events on the log, never_logged_in, days_inactive, flagged)
CASES = [
    ("inside@example.com", lambda log, u: log.add(89, "login", actor=u, hour=0), False, 89, False),
    ("threshold@example.com", lambda log, u: log.add(90, "login", actor=u, hour=23, minute=59), False, 90, True),
    ("lookback-edge@example.com", lambda log, u: log.add(100, "login", actor=u), False, 100, True),
    ("past-lookback@example.com", lambda log, u: log.add(101, "login", actor=u).add(200, "add", target=u), True, 200, True),
    ("new-joiner@example.com", lambda log, u: log.add(10, "add", target=u), True, 10, False),
    ("old-joiner@example.com", lambda log, u: log.add(120, "createUser", target=u), True, 120, True),
    ("no-events@example.com", lambda log, u: log, True, 365, True),
    ("failed-login@example.com", lambda log, u: log.add(1, "login", actor=u, status=401).add(120, "add", target=u), True, 120, True),
    ("token-only@example.com", lambda log, u: log.add(1, "tokenLogin", actor=u), False, 1, False),
    ("api-only@example.com", lambda log, u: log.add(1, "oidcTokenAuthorization", actor=u), True, 365, True),
    ("mixed-case@example.com", lambda log, u: log.add(1, "login", actor=u.upper()), False, 1, False),
    ("re-added@example.com", lambda log, u: log.add(300, "add", target=u).add(5, "add", target=u), True, 300, True),
    ("old-login-new-add@example.com", lambda log, u: log.add(95, "login", actor=u).add(5, "add", target=u), False, 95, True),
    ("workspace-add@example.com", lambda log, u: log.add(10, "add", target=u, ws="1001"), True, 365, True),
    ("failed-add@example.com", lambda log, u: log.add(10, "add", target=u, status=403), True, 10, False),
    ("workspace-login@example.com", lambda log, u: log.add(1, "login", actor=u, ws="1001"), False, 1, False),
    ("no-at-sign", lambda log, u: log.add(1, "login", actor=u), True, 365, True),
    ("other-service@example.com", lambda log, u: log.add(1, "login", actor=u, service="clusters"), True, 365, True),
    ("future@example.com", lambda log, u: log.add(-5, "login", actor=u), False, -5, False),
]


@pytest.fixture(scope="module")
def case_activity(spark):
    log = Log().add(365, "listUsers", actor="someone-else@example.com")
    for name, build, *_ in CASES:
        build(log, name)
    events = spark.createDataFrame(log.rows, EVENT_SCHEMA)
    users = spark.createDataFrame([(name, f"u{i}") for i, (name, *_rest) in enumerate(CASES)], "email STRING, user_id STRING")
    rows = detection.user_activity(users, events, AS_OF).collect()
    return {r["email"]: r for r in rows}


@pytest.mark.parametrize("name,build,never,days,flagged", CASES, ids=[c[0] for c in CASES])
def test_detection_case(case_activity, name, build, never, days, flagged):
    row = case_activity[name]
    assert row["never_logged_in"] is never
    assert row["days_inactive"] == days
    assert (row["days_inactive"] >= 90) is flagged


def test_empty_log_flags_nobody(spark):
    events = spark.createDataFrame([], EVENT_SCHEMA)
    users = spark.createDataFrame([("a@example.com", "u1")], "email STRING, user_id STRING")
    candidates = detection.inactive_candidates(users, events, AS_OF)
    assert candidates.count() == 0
    assert review.baseline_summary(candidates).count() == 0
    activity = detection.user_activity(users, events, AS_OF).collect()
    assert activity[0]["days_inactive"] is None


def test_policy_rejects_bad_settings():
    with pytest.raises(ValueError):
        Policy(login_actions=())
    with pytest.raises(ValueError):
        Policy(provisioning_actions=[])
    with pytest.raises(ValueError):
        Policy(inactivity_days=90, lookback_days=90)


def test_case_variants_share_signals(spark):
    log = Log().add(365, "listUsers", actor="x@example.com").add(3, "login", actor="Dup@Example.com")
    events = spark.createDataFrame(log.rows, EVENT_SCHEMA)
    directory = spark.createDataFrame(
        [("1", "Dup@example.com", True), ("2", "dup@example.com", True)], "id STRING, userName STRING, active BOOLEAN"
    )
    rows = detection.user_activity(roster.active_roster(directory), events, AS_OF).collect()
    assert sorted(r["user_id"] for r in rows) == ["1", "2"]
    assert {r["email"] for r in rows} == {"dup@example.com"}
    assert {r["days_inactive"] for r in rows} == {3}


def _page(users):
    return json.dumps({"schemas": ["urn:ietf:params:scim:api:messages:2.0:ListResponse"], "Resources": users})


def test_pages_roster_rules(spark):
    good = _page(
        [
            {"id": "1", "userName": "Absent@Example.com"},
            {"id": "2", "userName": "null@example.com", "active": None},
            {"id": "3", "userName": "false@example.com", "active": False},
            {"id": "4", "userName": "TRUE@example.com", "active": True},
            {"id": "5", "active": True},
            {"id": "6", "userName": None, "active": True},
        ]
    )
    pages = spark.createDataFrame(
        [
            (1, 200, good),
            (2, 429, '{"status": "429", "detail": "Too many requests"}'),
            (3, 502, "<html>Bad Gateway</html>"),
            (4, 200, _page([])),
        ],
        "page_id BIGINT, http_status INT, body STRING",
    )
    rows = sorted(tuple(r) for r in roster.roster_from_scim_pages(pages).collect())
    assert rows == [("", "5"), ("absent@example.com", "1"), ("true@example.com", "4")]
    problems = {r["page_id"]: r["problem"] for r in roster.page_problems(pages).collect()}
    assert problems == {2: "no_user_list", 3: "unreadable", 4: "empty_list"}
    check = roster.roster_count_check(roster.roster_from_scim_pages(pages), 4).first()
    assert (check["roster_rows"], check["expected_total"], check["matches"]) == (3, 4, False)


def _candidates(spark, rows):
    return spark.createDataFrame(
        rows, "email STRING, user_id STRING, never_logged_in BOOLEAN, days_inactive INT"
    )


def test_safelisted_first_choice_is_skipped(spark):
    cands = _candidates(
        spark,
        [("first@example.com", "u1", False, 200), ("second@example.com", "u2", False, 150), ("third@example.com", "u3", True, 400)],
    )
    safelist = spark.createDataFrame([("FIRST@example.com",), (" second@example.com",)], "email STRING")
    targets = actions.deactivation_targets(cands, safelist)
    assert {r["user_id"] for r in targets.collect()} == {"u2", "u3"}
    trial = actions.deactivation_plan(targets).collect()
    assert [(r["user_id"], r["mode"], r["resource"]) for r in trial] == [("u2", "dry_run", "Users/u2")]
    payload = json.loads(trial[0]["payload"])
    assert payload == {
        "schemas": ["urn:ietf:params:scim:api:messages:2.0:PatchOp"],
        "Operations": [{"op": "replace", "path": "active", "value": [{"value": "false"}]}],
    }


def test_no_targets_give_empty_plans(spark):
    empty = _candidates(spark, [])
    assert actions.canary_target(empty).count() == 0
    assert actions.deactivation_plan(empty).count() == 0
    after = spark.createDataFrame([], "id STRING, active BOOLEAN")
    assert actions.deactivation_readback(actions.deactivation_plan(empty, test_one=False), after).count() == 0


def test_readback_outcomes_and_undo(spark):
    plan = actions.deactivation_plan(
        _candidates(spark, [("a@x.com", "1", False, 100), ("b@x.com", "2", False, 100), ("c@x.com", "3", False, 100), ("d@x.com", "4", True, 100)]),
        dry_run=False,
        test_one=False,
    )
    after = spark.createDataFrame([("1", False), ("2", True), ("3", None)], "id STRING, active BOOLEAN")
    outcomes = {r["user_id"]: r["outcome"] for r in actions.deactivation_readback(plan, after).collect()}
    assert outcomes == {"1": "confirmed", "2": "still_active", "3": "unknown", "4": "unknown"}
    undo = actions.reactivation_plan(actions.deactivation_readback(plan, after)).collect()
    assert [r["user_id"] for r in undo] == ["1"]
    assert json.loads(undo[0]["payload"])["Operations"][0]["value"] == [{"value": "true"}]


def test_waves_double(spark):
    rows = [(f"user{i:03d}@x.com", f"{i:03d}", False, 100 + i) for i in range(75)]
    waves = actions.deactivation_waves(_candidates(spark, rows), ranges=7).orderBy("position").collect()
    assert [r["position"] for r in waves] == list(range(1, 76))
    assert waves[0]["user_id"] == "074"  # most idle first
    sizes = {}
    for r in waves:
        sizes[r["wave"]] = sizes.get(r["wave"], 0) + 1
    assert sizes == {0: 1, 1: 10, 2: 20, 3: 40, 4: 4}


def test_directory_checks(spark):
    directory = spark.createDataFrame(
        [
            ("1", "a@x.com", True),
            ("2", "A@x.com", True),
            ("3", None, True),
            ("4", "svc-bot", None),
            ("5", "b@x.com ", False),
            ("5", "c@x.com", True),
        ],
        "id STRING, userName STRING, active BOOLEAN",
    )
    checks = {r["check_name"]: r["failing_rows"] for r in roster.directory_export_validation(directory).collect()}
    assert checks == {
        "null_user_name": 1,
        "no_at_sign": 1,
        "untrimmed": 1,
        "null_active": 1,
        "case_duplicate": 2,
        "duplicate_id": 2,
    }


def test_uncounted_activity_finds_api_users(spark):
    log = Log().add(365, "listUsers", actor="z@x.com").add(3, "oidcTokenAuthorization", actor="api@x.com")
    log.add(4, "oidcTokenAuthorization", actor="API@x.com").add(89, "getUser", actor="api@x.com")
    log.add(90, "getUser", actor="api@x.com")
    events = spark.createDataFrame(log.rows, EVENT_SCHEMA)
    users = spark.createDataFrame([("api@x.com", "u1")], "email STRING, user_id STRING")
    cands = detection.inactive_candidates(users, events, AS_OF)
    rows = {r["action_name"]: r["events"] for r in review.uncounted_activity(cands, events, AS_OF).collect()}
    assert rows == {"oidcTokenAuthorization": 2, "getUser": 1}


def test_cutoff_hides_later_events(spark):
    log = Log().add(365, "listUsers", actor="z@x.com").add(5, "login", actor="a@x.com")
    events = spark.createDataFrame(log.rows, EVENT_SCHEMA)
    earlier = detection.before(events, AS_OF - dt.timedelta(days=5))
    assert earlier.where(F.col("action_name") == "login").count() == 0
