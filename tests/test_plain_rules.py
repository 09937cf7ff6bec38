"""Jobs against their rules written out in plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from idlescope.operators import coverage, shifts, typos
from idlescope.plans import action_jobs, decision_jobs, detection_jobs
from idlescope.plans.review import Review
from idlescope.streaming import jobs as streaming


def covered(pages):
    """Runs of equal coverage, position by position."""
    count, ends, top = Counter(), Counter(), 0
    for start, body in pages:
        top = max(top, start - 1)
        try:
            users = json.loads(body)["Resources"]
        except (ValueError, KeyError, TypeError):
            continue
        if isinstance(users, list):
            count.update(range(start, start + len(users)))
            top = max(top, start + len(users) - 1)
            ends[start] += not users
    rows = []
    for at in range(1, top + 1):
        if rows and rows[-1][2] == count[at]:
            rows[-1][1] = at
        else:
            rows.append([at, at, count[at]])
    return sorted([tuple(row) for row in rows] + [(top + 1, None, ends[top + 1])])


@pytest.mark.parametrize("pages", [
    [],
    [(1, 3), (4, 3), (7, 0)],
    [(1, 3), (1, 3), (3, 4), (12, 2), (14, None)],
    [(-2, 5), (0, 1), (5, 0), (9, None)],
    [(4, 2), (6, 2), (8, 0), (8, 0)],
])
def test_page_coverage(spark, pages):
    landed = [(start, "gateway error" if n is None else json.dumps({"Resources": [{"id": "1"}] * n})) for start, n in pages]
    frame = spark.createDataFrame(landed, "start_index LONG, body STRING").withColumns({"page_id": F.lit(1), "http_status": F.lit(200)})
    assert sorted(tuple(row) for row in coverage.page_coverage(frame, ranges=3).collect()) == covered(landed)


def test_page_coverage_of_the_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        landed = [tuple(row) for row in Review(spark, folder).table("scim_user_pages").select("start_index", "body").collect()]
        assert sorted(tuple(row) for row in action_jobs.roster_page_coverage(spark, folder).collect()) == covered(landed)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_typos_equal_a_comparison_of_all_pairs(spark):
    names = ["", "a", "ab", "ba", "ann@x.com", "anne@x.com", "nan@x.com", "ann@x.con", "ännä@x.com", "bob@x.com", "ann@x.com", " ann@x.com", "bobby@x.com"]
    entries = ["Ann@x.com", "anm@x.com", "ann@x.com ", "an@y.com", "", "b", "aab", "änna@x.com", "bob@x.com", "bobbyy@x.co"]
    roster = spark.createDataFrame([(name, str(i)) for i, name in enumerate(names)], "email STRING, user_id STRING")
    found = typos.safelist_typos(roster, spark.createDataFrame([(x,) for x in [*entries, *entries]], "email STRING"))
    safe = {x.lower() for x in entries}
    expected = {(name, str(i), entry, edits(name, entry), entry in names)
                for i, name in enumerate(names) if name not in safe for entry in safe if 1 <= edits(name, entry) <= 2}
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_daily_signals_answer_reviews_of_any_date(spark, sf001, odd):
    for folder in (sf001, odd):
        store = streaming.daily_signal_store(spark, folder)
        assert store.count() == store.select("email", "event_date").distinct().count()
        onboarded = store.groupBy("email").agg(F.min("onboarded_ts").alias("t")).where("t IS NOT NULL")
        assert {tuple(r) for r in onboarded.collect()} == {tuple(r) for r in detection_jobs.first_provisioning(spark, folder).collect()}
        for as_of in (None, dt.date(2025, 9, 1)):
            quick = sorted(tuple(r) for r in streaming.inactive_from_signals(spark, folder, as_of).collect())
            assert quick == sorted(tuple(r) for r in detection_jobs.inactive_candidates(spark, folder, as_of).collect())


def test_return_curve(spark, sf001):
    r = Review.open(spark, sf001)
    days = defaultdict(set)
    for row in r.logins(with_lookback=False).where(F.col("event_date") <= F.lit(r.as_of)).select("email", "event_date").collect():
        days[row[0]].add(row[1])
    closed, every = Counter(), []
    for own in days.values():
        own = sorted(own)
        closed.update((b - a).days for a, b in zip(own, own[1:]))
        every += [(b - a).days for a, b in zip(own, [*own[1:], r.as_of])]
    away, expected = 1.0, []
    for length in sorted(closed):
        risk = sum(x >= length for x in every)
        away *= 1 - closed[length] / risk
        expected.append((length, risk, closed[length], pytest.approx(away)))
    assert sorted(tuple(row) for row in decision_jobs.return_curve(spark, sf001).collect()) == expected


def test_cuts_cost_least_of_all_divisions():
    rng = np.random.default_rng(3)

    def cost(own, total, cuts, penalty):
        edges, value = [0, *cuts, len(own)], penalty * len(cuts)
        for a, b in zip(edges, edges[1:]):
            k, n = own[a:b].sum(), total[a:b].sum()
            value -= 2 * sum(x * math.log(x / n) for x in (k, n - k) if x)
        return value

    for penalty in (1.0, 5.0, 30.0):
        for _ in range(20):
            total = rng.integers(1, 60, 9)
            own = rng.binomial(total, np.repeat(rng.choice([0, 0.1, 0.5, 1], 3), 3))
            every = (cuts for size in range(9) for cuts in itertools.combinations(range(1, 9), size))
            least = min(cost(own, total, cuts, penalty) for cuts in every)
            assert cost(own, total, shifts.best_cuts(own, total, penalty), penalty) == pytest.approx(least)


def test_planted_shifts_are_found_on_their_day(spark):
    first = dt.date(2025, 1, 1)
    rows = [(f"{day}-{n}", "samlLogin" if n < 50 else "old" if n < 60 and day < 40 else "new" if n < 60 else "add", first + dt.timedelta(day))
            for day in range(90) for n in range(100)]
    events = spark.createDataFrame([*rows, *rows[:500]], "event_id STRING, action_name STRING, event_date DATE")
    got = {tuple(row) for row in shifts.action_shifts(events).collect()}
    assert got == {("old", dt.date(2025, 2, 10), 0.1, 0.0), ("new", dt.date(2025, 2, 10), 0.0, 0.1)}
    assert shifts.action_shifts(events.limit(0)).count() == 0


def test_compliance_record_accounts_for_everyone(spark, sf001):
    r = Review.open(spark, sf001)
    targets = {row["user_id"] for row in action_jobs.deactivation_full_plan(spark, sf001).collect()}
    protected = {row["user_id"] for row in action_jobs.safelisted_candidates(spark, sf001).collect()}
    days = {row["user_id"]: row["days_inactive"] for row in r.activity().collect()}
    after = {row["id"]: row["active"] for row in r.table("directory_recheck").collect()}
    expected = set()
    for row in r.directory().collect():
        own = row["id"]
        standing = "not_on_roster" if own not in days else "target" if own in targets else "protected" if own in protected else "active"
        active = after.get(own)
        finding = "unknown" if active is None else {("target", True): "overdue", ("active", False): "unplanned", ("protected", False): "unplanned",
                                                    ("not_on_roster", True): "unreviewed"}.get((standing, active), "ok")
        expected.add((own, row["userName"], standing, days.get(own), active, finding))
    assert {tuple(row) for row in action_jobs.compliance_record(spark, sf001).collect()} == expected
