"""Alerts for planned changes that no later export confirms, against a plain reading of the rule."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from idlescope.plans import action_jobs
from idlescope.sources.tables import read_table
from idlescope.streaming.confirmations import unconfirmed_change_alerts

REVIEW = dt.date(2026, 1, 2)


@pytest.fixture
def landed(sf0001, tmp_path):
    """The input tables, and a folder of directory exports that is still empty but for one stranger."""
    for name in ("audit_events", "directory_users", "safelist_entries"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    (tmp_path / "directory_recheck.parquet").mkdir()
    deliver(tmp_path, "0", [("stranger", False, 3, 6), (None, False, 3, 6)])
    return tmp_path


def deliver(landed, name, rows):
    """Add one export file with made-up rows: id, active, day of January 2026 and hour."""
    table = pa.table({
        "id": pa.array([r[0] for r in rows], pa.string()),
        "userName": pa.array([None] * len(rows), pa.string()),
        "active": pa.array([r[1] for r in rows], pa.bool_()),
        "checked_at": pa.array([dt.datetime(2026, 1, r[2], r[3], tzinfo=dt.timezone.utc) for r in rows], pa.timestamp("us", "UTC")),
    })
    pq.write_table(table, landed / "directory_recheck.parquet" / f"{name}.parquet")


def test_alerts_follow_the_exports(spark, landed):
    planned = [row.user_id for row in action_jobs.deactivation_full_plan(spark, str(landed)).collect()]
    assert len(planned) >= 7
    confirmed, active, unset, late, newest_first, last_hour, *rest = planned
    deliver(landed, "1", [(late, False, 10, 0), (newest_first, True, 9, 5), (active, True, 5, 1), (unset, None, 4, 1)])
    deliver(landed, "2", [(confirmed, True, 3, 1), (newest_first, False, 4, 5), (last_hour, False, 9, 23), (active, None, 4, 1)])
    deliver(landed, "3", [(confirmed, False, 2, 0)])

    def alerts(**options):
        found = unconfirmed_change_alerts(spark, str(landed), max_files_per_trigger=1, **options).collect()
        return sorted((row.user_id, row.due_on, row.last_active) for row in found)

    due = dt.date(2026, 1, 9)
    assert alerts(complete_until=dt.date(2026, 1, 8)) == []
    expected = sorted([(active, due, True), (unset, due, None), (late, due, None), *((user, due, None) for user in rest)], key=lambda r: r[0])
    assert alerts() == expected
    # A later run repeats nothing, and a confirmation that arrives after the alert removes none.
    deliver(landed, "4", [(active, False, 11, 0)])
    assert alerts() == expected


def test_repeated_accounts_give_an_alert_for_each_planned_row(spark, odd):
    planned = action_jobs.deactivation_full_plan(spark, odd, as_of=REVIEW).collect()
    exports = read_table(spark, odd, "directory_recheck").where("active = false").selectExpr("id", "date(checked_at) AS day").collect()
    confirmed = {row.id for row in exports if row.day and REVIEW <= row.day <= REVIEW + dt.timedelta(days=7)}
    expected = Counter((row.email, row.user_id) for row in planned if row.user_id not in confirmed)
    found = unconfirmed_change_alerts(spark, odd, as_of=REVIEW).collect()
    assert expected and Counter((row.email, row.user_id) for row in found) == expected
