"""Structured Streaming jobs over the audit log.

Each job reads the log as a stream with a declared schema and keeps its progress in a
checkpoint beside its output tables, so a stopped job resumes where it left off.
Every micro-batch only adds files: new events by event_id, or the accounts and windows that
the batch changed, under the batch's number. A batch replayed after a stop adds what is
missing and nothing twice, and no earlier batch is ever rewritten. Hourly results are counted again
from the de-duplicated events of the hours a batch touches, so a late row however late lands in its
window and copies count once, without keeping every event id in streaming state.

The registered jobs drain what is available (trigger availableNow) and return the result
table; `start_*` variants keep running on a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from idlescope.functions.columns import empty_frame, is_human, utc_date
from idlescope.operators import detection, signals
from idlescope.plans.publish import table_location
from idlescope.plans.review import Review
from idlescope.plans.tables import merge_events, read_batches, read_events, read_partitions, write_batch
from idlescope.policy import DEFAULT_POLICY, Policy
from idlescope.sources import tables
from idlescope.sources.audit import flat_events


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table as a stream of files, in arrival order, with its declared schema.

    The table may be a folder of Parquet files or a single file; a single file is read
    through its folder with a file-name filter."""
    path = tables.table_path(tables_dir, name).rstrip("/")
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_single_file(tables.read_table(spark, tables_dir, name), path):
        return reader.parquet(path)
    folder, file = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file).parquet(folder)


def audit_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The audit log as a stream of files."""
    return table_stream(spark, tables_dir, "audit_events", max_files_per_trigger)


def _is_single_file(table: DataFrame, path: str) -> bool:
    """Whether a path names one file rather than a folder, asked through Spark's own file
    listing so it works on any Hadoop-compatible store."""
    files = table.inputFiles()
    return len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == path.rsplit("/", 1)[-1]


def checkpoint_location(spark: SparkSession, namespace: str, job: str) -> str:
    """Stream progress lives beside the tables it writes, so a table and the record of
    what it already holds are always moved, kept or dropped together."""
    return table_location(spark, os.path.join("_streams", job), namespace)


def run_stream(stream_writer, available_now: bool, processing_time: str) -> StreamingQuery:
    if available_now:
        query = stream_writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return stream_writer.trigger(processingTime=processing_time).start()


def stored_rows(spark: SparkSession, found: DataFrame | None, schema: str) -> DataFrame:
    """A stored table, or no rows with its schema when nothing has arrived yet."""
    empty = empty_frame(spark, schema)
    return empty if found is None else found.select(*empty.columns)


def _touched_dates(batch: DataFrame) -> list:
    return [r[0] for r in batch.select(utc_date("event_time")).distinct().collect()]


# -- de-duplicated event table ---------------------------------------------------------------


def start_audit_ingest(spark: SparkSession, tables_dir: str, available_now: bool = True,
                       processing_time: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    r = Review(spark, tables_dir)
    target = table_location(spark, "audit_events_stream", r.namespace)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_events(batch, target, read_back=False)

    writer = (
        audit_stream(spark, tables_dir, max_files_per_trigger)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_location(spark, r.namespace, "audit_ingest"))
    )
    return run_stream(writer, available_now, processing_time)


def audit_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the audit log as a stream into a de-duplicated event table that survives
    stops and restarts; returns the table (one row per event_id, all log columns)."""
    start_audit_ingest(spark, tables_dir)
    r = Review(spark, tables_dir)
    return stored_rows(spark, read_events(spark, table_location(spark, "audit_events_stream", r.namespace)), tables.AUDIT_EVENTS_SCHEMA)


# -- per-account state -------------------------------------------------------------------------


def _state_job(spark: SparkSession, tables_dir: str, name: str, keep, agg, value: str,
               available_now: bool, processing_time: str, max_files_per_trigger: int | None) -> DataFrame:
    """A per-email aggregate (max or min of event_time) kept in streaming state. Each batch
    stores the emails it changed; reading takes the maximum or minimum over all batches."""
    r = Review(spark, tables_dir)
    target = table_location(spark, name, r.namespace)
    updates = keep(flat_events(audit_stream(spark, tables_dir, max_files_per_trigger))).groupBy("email").agg(
        agg("event_time").alias(value)
    )

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, target, batch_id))
        .option("checkpointLocation", checkpoint_location(spark, r.namespace, name))
    )
    run_stream(writer, available_now, processing_time)
    changes = read_batches(spark, target)
    found = None if changes is None else changes.groupBy("email").agg(agg(value).alias(value))
    return stored_rows(spark, found, f"email STRING, {value} TIMESTAMP")


def streaming_last_login_state(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                               available_now: bool = True, processing_time: str = "1 minute",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Each human actor's latest successful login (no lookback bound), maintained from
    the stream; a late row only ever moves it forward."""
    return _state_job(spark, tables_dir, "last_login_state", lambda ev: signals.counted_logins(ev, policy, None),
                      F.max, "last_login_ts", available_now, processing_time, max_files_per_trigger)


def streaming_onboarding_state(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                               available_now: bool = True, processing_time: str = "1 minute",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Each human account's earliest account-level provisioning time, maintained from the
    stream; a late-arriving older add replaces a newer one."""
    return _state_job(spark, tables_dir, "onboarding_state", lambda ev: signals.provisioning_events(ev, policy),
                      F.min, "onboarded_ts", available_now, processing_time, max_files_per_trigger)


# -- daily signals -----------------------------------------------------------------------------

DAILY_SIGNALS = "email STRING, event_date DATE, last_login_ts TIMESTAMP, onboarded_ts TIMESTAMP"


def _daily_signals(events: DataFrame, policy: Policy) -> DataFrame:
    """Latest login and earliest provisioning of each account and day, and under a null email the
    start of the day's history."""
    none = F.lit(None).cast("timestamp")
    logins = signals.counted_logins(events, policy, None).select("email", "event_date", F.col("event_time").alias("last_login_ts"), none.alias("onboarded_ts"))
    added = signals.provisioning_events(events, policy).select("email", "event_date", none.alias("last_login_ts"), F.col("event_time").alias("onboarded_ts"))
    start = events.where(signals.in_service(policy)).select(F.lit(None).cast("string").alias("email"), "event_date", none.alias("last_login_ts"), F.col("event_time").alias("onboarded_ts"))
    return _merged_signals(logins.unionByName(added).unionByName(start))


def _merged_signals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("email", "event_date").agg(F.max("last_login_ts").alias("last_login_ts"), F.min("onboarded_ts").alias("onboarded_ts"))


def _signal_store(spark: SparkSession, tables_dir: str, policy: Policy, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the log files that have landed since the last call; returns all stored signals.

    Each batch stores its own maximums and minimums. Those of all batches merge when read, so late
    events correct their own day, and files taken in twice or in another order change nothing. Each
    policy's action lists have a store of their own."""
    r = Review(spark, tables_dir, policy=policy)
    counted = repr((sorted(policy.login_actions), sorted(policy.provisioning_actions), policy.service, policy.account_workspace, policy.success_status))
    name = f"daily_signals_{hashlib.sha1(counted.encode()).hexdigest()[:8]}"
    target = table_location(spark, name, r.namespace)
    writer = (
        audit_stream(spark, tables_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, number: write_batch(_daily_signals(flat_events(batch), policy), target, number))
        .option("checkpointLocation", checkpoint_location(spark, r.namespace, name))
    )
    run_stream(writer, True, "")
    return stored_rows(spark, read_batches(spark, target), DAILY_SIGNALS)


def daily_signal_store(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each account's latest login and earliest provisioning of every day, kept up to date from the
    log files that are new."""
    return _merged_signals(_signal_store(spark, tables_dir, policy, max_files_per_trigger).where(F.col("email").isNotNull()))


def inactive_from_signals(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The candidates of a review on any date, from the stored daily signals and new log files alone."""
    r = Review.open(spark, tables_dir, as_of, policy)
    store = _signal_store(spark, tables_dir, policy)
    people = store.where(F.col("email").isNotNull())
    logins = people.where(signals.in_lookback(policy, r.as_of)).groupBy("email").agg(F.max("last_login_ts").alias("last_login_ts"))
    onboarded = people.groupBy("email").agg(F.min("onboarded_ts").alias("onboarded_ts"))
    floor = store.where(F.col("email").isNull()).agg(F.min("onboarded_ts").alias("audit_start_ts"))
    activity = detection.activity_from_signals(r.roster(), logins, onboarded, floor, r.as_of)
    return activity.where(F.col("days_inactive") >= F.lit(policy.inactivity_days))


# -- windowed counts ------------------------------------------------------------------------------

HOUR = 3_600_000_000  # microseconds


def _windowed_job(spark: SparkSession, tables_dir: str, name: str, select_events, aggregate,
                  schema: str, available_now: bool, processing_time: str, max_files_per_trigger: int | None) -> DataFrame:
    """Add the batch's selected events to a de-duplicated event table, then count the hours that the
    batch touched again from that table and store them under the batch's number. Reading takes each
    hour from the last batch that touched it."""
    r = Review(spark, tables_dir)
    events_path = table_location(spark, f"{name}_events", r.namespace)
    result_path = table_location(spark, name, r.namespace)

    def process(batch: DataFrame, batch_id: int) -> None:
        # The selected rows (a few narrow columns) are read several times: kept once.
        selected = select_events(flat_events(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            dates = _touched_dates(selected)
            if not dates:
                return
            merge_events(selected, events_path, read_back=False)
            hours = selected.select(_hour("event_time").alias("window_start")).distinct()
            span = hours.agg(F.min(F.unix_micros("window_start")), F.max(F.unix_micros("window_start"))).first()
            if span[0] is None:
                return
            # The bounds reach the scan, which skips files of earlier batches without these hours.
            start, end = (F.timestamp_micros(F.lit(moment)) for moment in (span[0], span[1] + HOUR))
            recent = read_partitions(batch.sparkSession, events_path, dates).where((F.col("event_time") >= start) & (F.col("event_time") < end))
            write_batch(aggregate(recent).join(hours, "window_start", "left_semi"), result_path, batch_id)
        finally:
            selected.unpersist()

    writer = (
        audit_stream(spark, tables_dir, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_location(spark, r.namespace, name))
    )
    run_stream(writer, available_now, processing_time)
    windows = read_batches(spark, result_path)
    if windows is not None:
        windows = windows.join(windows.groupBy("window_start").agg(F.max("batch").alias("batch")), ["window_start", "batch"])
    return stored_rows(spark, windows, schema)


def _hour(ts: str) -> F.Column:
    return F.window(ts, "1 hour").start


def streaming_hourly_action_counts(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                                   available_now: bool = True, processing_time: str = "1 minute",
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct account-service events per action and UTC hour, late rows included."""

    def select_events(ev: DataFrame) -> DataFrame:
        return ev.where(signals.in_service(policy)).select("event_id", "event_time", "action_name")

    def aggregate(ev: DataFrame) -> DataFrame:
        return ev.groupBy(_hour("event_time").alias("window_start"), "action_name").agg(
            F.count_distinct("event_id").alias("events")
        )

    return _windowed_job(spark, tables_dir, "hourly_action_counts", select_events, aggregate,
                         "window_start TIMESTAMP, action_name STRING, events BIGINT",
                         available_now, processing_time, max_files_per_trigger)


def streaming_failed_login_alerts(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                                  min_failures: int = 3, available_now: bool = True,
                                  processing_time: str = "1 minute",
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for human actors with at least `min_failures` failed logins in one UTC hour."""

    def select_events(ev: DataFrame) -> DataFrame:
        failed = (
            signals.in_service(policy)
            & signals.is_login(policy)
            & F.col("status_code").isNotNull()
            & (F.col("status_code") != F.lit(policy.success_status))
            & is_human("actor_email")
        )
        return ev.where(failed).select("event_id", "event_time", F.lower("actor_email").alias("email"))

    def aggregate(ev: DataFrame) -> DataFrame:
        return (
            ev.groupBy("email", _hour("event_time").alias("window_start"))
            .agg(F.count_distinct("event_id").alias("failures"))
            .where(F.col("failures") >= F.lit(min_failures))
        )

    return _windowed_job(spark, tables_dir, "failed_login_alerts", select_events, aggregate,
                         "email STRING, window_start TIMESTAMP, failures BIGINT",
                         available_now, processing_time, max_files_per_trigger)
