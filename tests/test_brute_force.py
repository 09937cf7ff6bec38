"""The detection against a plain-Python statement of the rule, on generated logs.

Every log here is made up by the test: a handful of accounts, random sign-ins,
provisioning events, failures, other services and workspaces, case variants and copies.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from idlescope.operators import detection
from idlescope.policy import Policy

AS_OF = dt.date(2025, 6, 30)
POLICY = Policy()
NAMES = ["ann@x.com", "Bob@X.com", "carol@x.com", "svc-robot", "dan@x.com"]
ACTIONS = ["login", "tokenLogin", "samlLogin", "oidcTokenAuthorization", "add", "createUser", "logout"]
SCHEMA = (
    "event_id STRING, workspace_id STRING, event_time TIMESTAMP, event_date DATE, service_name STRING, "
    "action_name STRING, actor_email STRING, target_user_name STRING, status_code INT"
)

event = st.tuples(
    st.integers(min_value=-10, max_value=400),  # days before the review date
    st.integers(min_value=0, max_value=23),  # hour
    st.sampled_from(ACTIONS),
    st.sampled_from(NAMES),
    st.sampled_from(["lower", "upper", "same"]),
    st.sampled_from([200, 200, 200, 401, 403, None]),
    st.sampled_from(["accounts", "accounts", "accounts", "clusters"]),
    st.sampled_from(["0", "0", "1001"]),
    st.booleans(),  # delivered twice
)


def build_rows(events):
    rows = []
    for i, (days, hour, action, name, case, status, service, ws, twice) in enumerate(events):
        who = {"lower": name.lower(), "upper": name.upper(), "same": name}[case]
        day = AS_OF - dt.timedelta(days=days)
        t = dt.datetime(day.year, day.month, day.day, hour, 30, tzinfo=dt.timezone.utc)
        provisioning = action in ("add", "createUser")
        row = (f"e{i}", ws, t, day, service, action,
               "admin@x.com" if provisioning else who, who if provisioning else None, status)
        rows.append(row)
        if twice:
            rows.append(row)
    return rows


def expected(rows, roster):
    """The rule, written directly in Python."""
    floor = min((r[2] for r in rows if r[4] == "accounts"), default=None)
    start = POLICY.lookback_start(AS_OF)
    logins, onboard = {}, {}
    for _, ws, t, day, service, action, actor, target, status in rows:
        if service != "accounts":
            continue
        if action in POLICY.login_actions and status == 200 and actor and "@" in actor and day >= start:
            key = actor.lower()
            logins[key] = max(logins.get(key, t), t)
        if action in POLICY.provisioning_actions and ws == "0" and target and "@" in target:
            key = target.lower()
            onboard[key] = min(onboard.get(key, t), t)
    out = {}
    for email, user_id in roster:
        last = logins.get(email)
        eff = last or onboard.get(email) or floor
        days = None if eff is None else (AS_OF - eff.astimezone(dt.timezone.utc).date()).days
        out[user_id] = (last is None, days)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=0, max_size=25))
def test_activity_matches_the_rule(spark, events):
    rows = build_rows(events)
    roster = [(n.lower(), f"u{i}") for i, n in enumerate(NAMES)] + [("ann@x.com", "u-dup")]
    got = {
        r["user_id"]: (r["never_logged_in"], r["days_inactive"])
        for r in detection.user_activity(
            spark.createDataFrame(roster, "email STRING, user_id STRING"),
            spark.createDataFrame(rows, SCHEMA),
            AS_OF,
        ).collect()
    }
    assert got == expected(rows, roster)
