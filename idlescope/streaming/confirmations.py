"""Planned deactivations that later directory exports do not confirm in time.

The exports arrive as a stream, in any order. Streaming state holds one entry for each account with an
open change, taken from the plan when the stream first starts. A confirmation removes the entry. A timer
at the end of the due date turns what is left into an alert, whether or not the account was seen again.

Rows of the exports do not move the clock of these timers: an older export may still follow a newer one.
It moves when a run states up to which day all exports have arrived.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from idlescope.functions.columns import literal_rows, utc_date
from idlescope.operators import actions
from idlescope.plans.publish import publish, read_published, table_location
from idlescope.plans.review import Review
from idlescope.plans.tables import read_batches, write_batch
from idlescope.policy import DEFAULT_POLICY, Policy
from idlescope.streaming.jobs import checkpoint_location, run_stream, stored_rows, table_stream

ALERTS = "email STRING, user_id STRING, due_on DATE, last_active BOOLEAN"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"  # timers need this one


def _end_of(day: dt.date) -> dt.datetime:
    """The first moment after a UTC date."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)


class OpenChanges(StatefulProcessor):
    """The planned changes of one account until they are confirmed or due."""

    def __init__(self, due_on: dt.date):
        self.due_on = due_on
        self.timer = int(_end_of(due_on).timestamp() * 1000) - 1

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "emails ARRAY<STRING>, active BOOLEAN, checked_at BIGINT")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.open.update((initialState.emails, None, None))
        self.handle.registerTimer(self.timer)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if self.open.exists():
            emails, active, checked_at = self.open.get()
            for row in rows:
                if row.active is False:
                    self.open.clear()
                    self.handle.deleteTimer(self.timer)
                    return
                if checked_at is None or row.checked_at >= checked_at:
                    active, checked_at = row.active, row.checked_at
            self.open.update((emails, active, checked_at))
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        emails, active, _ = self.open.get()
        self.open.clear()
        for email in emails:
            yield Row(email=email, user_id=key[0], due_on=self.due_on, last_active=active)

    def close(self) -> None:
        pass


def unconfirmed_change_alerts(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                              policy: Policy = DEFAULT_POLICY, wait_days: int = 7, complete_until: dt.date | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert for each planned deactivation that no directory export confirms within `wait_days`.

    An export row counts if its UTC date lies from the review date to the due date. `last_active` is the
    latest state that such a row gave, null if the account did not appear. `complete_until` is the last day
    whose exports have all arrived; without it the stream counts as ended and every change as due.
    Each review date, policy and waiting time has a stream of its own. It reads an export once, and a run
    after a stop goes on where the last one ended, so an alert is never repeated."""
    r = Review.open(spark, tables_dir, as_of, policy)
    due_on = r.as_of + dt.timedelta(days=wait_days)
    name = f"unconfirmed_changes_{hashlib.sha1(repr((r.as_of, wait_days, policy)).encode()).hexdigest()[:12]}"
    target, clock = (table_location(spark, part, r.namespace) for part in (name, f"{name}_clock"))

    planned = read_published(spark, f"{name}_plan", r.namespace)
    if planned is None:
        targets = actions.deactivation_targets(r.candidates(), r.table("safelist_entries"))
        planned = publish(targets.groupBy("user_id").agg(F.collect_list("email").alias("emails")), f"{name}_plan", r.namespace)

    def tick(moment: dt.datetime) -> None:
        literal_rows(spark, "moment", [moment], "timestamp").write.mode("append").parquet(clock)

    def advance() -> None:
        exports = table_stream(spark, tables_dir, "directory_recheck", max_files_per_trigger)
        in_time = exports.where(utc_date("checked_at").between(F.lit(r.as_of), F.lit(due_on)) & F.col("id").isNotNull())
        seen = in_time.select(F.col("id").alias("user_id"), "active", F.unix_micros("checked_at").alias("checked_at"))
        ticks = spark.readStream.schema("moment TIMESTAMP").parquet(clock)
        alerts = (
            seen.unionByName(ticks, allowMissingColumns=True).withWatermark("moment", "0 seconds").groupBy("user_id")
            .transformWithState(OpenChanges(due_on), ALERTS, "append", "EventTime", planned.groupBy("user_id"))
        )
        writer = (
            alerts.writeStream.foreachBatch(lambda batch, number: write_batch(batch, target, number))
            .option("checkpointLocation", checkpoint_location(spark, r.namespace, name))
        )
        before = spark.conf.get(STATE_STORE)
        spark.conf.set(STATE_STORE, ROCKSDB)
        try:
            run_stream(writer, True, "")
        finally:
            spark.conf.set(STATE_STORE, before)

    tick(_end_of(r.as_of - dt.timedelta(days=1)))
    advance()
    # Only now have all exports been read that had arrived.
    tick(_end_of(complete_until or due_on))
    advance()
    return stored_rows(spark, read_batches(spark, target), ALERTS)
