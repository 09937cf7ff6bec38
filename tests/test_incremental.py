"""Incremental tables and streams: reruns, restarts and replays add nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from idlescope.sources import tables
from idlescope.streaming import jobs as streaming


def _land(spark, sf001, parts_now: int | None = None):
    """A fresh copy of the sf0.01 tables whose audit log lands as several files; copies and
    late rows spread over the files. Returns the folder, the full log and the parts not
    yet landed."""
    folder = tempfile.mkdtemp(prefix="idlescope-landed-")
    for name in ("directory_users", "audit_deliveries", "safelist_entries", "directory_recheck"):
        tables.read_table(spark, sf001, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    audit = tables.audit_events(spark, sf001)
    parts = audit.randomSplit([1.0, 1.0, 1.0], seed=7)
    now = parts if parts_now is None else parts[:parts_now]
    for part in now:
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, "audit_events.parquet"))
    return folder, audit, parts[len(now):]


@pytest.fixture()
def landed(spark, sf001):
    folder, audit, _ = _land(spark, sf001)
    return folder, audit


def test_stream_ingest_survives_restart(spark, sf001):
    folder, audit, later = _land(spark, sf001, parts_now=1)
    first = streaming.audit_stream_ingest(spark, folder).count()
    # More files land; the job restarts from its saved progress.
    for part in later:
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, "audit_events.parquet"))
    again = streaming.audit_stream_ingest(spark, folder)
    expected = audit.select("event_id").distinct().count()
    assert 0 < first < expected
    assert again.count() == expected
    assert again.select("event_id").distinct().count() == expected
    # Running once more finds nothing new and leaves the table as it is.
    assert streaming.audit_stream_ingest(spark, folder).count() == expected


def test_stream_state_and_windows_survive_restart(spark, landed, sf001):
    folder, audit = landed
    a = streaming.streaming_last_login_state(spark, folder, max_files_per_trigger=1)
    b = streaming.streaming_hourly_action_counts(spark, folder, max_files_per_trigger=1)
    from idlescope.plans.review import Review

    r = Review(spark, sf001)
    from idlescope.operators import signals

    exact = signals.counted_logins(r.events(), r.policy, None).groupBy("email").agg(F.max("event_time").alias("t"))
    assert sorted(tuple(x) for x in a.collect()) == sorted(tuple(x) for x in exact.collect())
    hourly = (
        audit.where(F.col("service_name") == "accounts")
        .groupBy(F.window("event_time", "1 hour").start.alias("w"), "action_name")
        .agg(F.count_distinct("event_id").alias("n"))
    )
    assert sorted(tuple(x) for x in b.collect()) == sorted(tuple(x) for x in hourly.collect())


def test_defective_export_is_not_published(spark, tmp_path):
    from idlescope.plans import action_jobs

    # A made-up export with a repeated id and a missing name.
    folder = tmp_path / "tables"
    spark.createDataFrame(
        [("1", "a@x.com", True), ("1", "b@x.com", True), ("2", None, True)],
        "id STRING, userName STRING, active BOOLEAN",
    ).write.parquet(str(folder / "directory_users.parquet"))
    with pytest.raises(ValueError, match="duplicate_id=2"):
        action_jobs.publish_checked_roster(spark, str(folder))


def test_overlapping_and_failed_publishers_leave_readable_tables(spark):
    from idlescope.plans.publish import publish, read_published

    def rows(df):
        return sorted(r[0] for r in df.collect())

    first = publish(spark.range(3), "overlap", "tests")
    second = publish(spark.range(5), "overlap", "tests")
    assert rows(first) == [0, 1, 2] and rows(second) == [0, 1, 2, 3, 4]
    with pytest.raises(Exception, match="broken row"):
        publish(spark.range(9).select(F.raise_error(F.lit("broken row")).cast("long").alias("id")), "overlap", "tests")
    assert rows(read_published(spark, "overlap", "tests")) == [0, 1, 2, 3, 4]


def _at(spark, *rows):
    return spark.createDataFrame(list(rows), "event_id STRING, event_time STRING, event_date STRING, origin STRING").withColumn(
        "event_time", F.to_timestamp("event_time")).withColumn("event_date", F.to_date("event_date"))
