"""Back-dated detection: what a review would have flagged on earlier dates.

A run at date R sees only events before 00:00 UTC of R. Running the detection once per
date would scan the log once per date; instead all run dates are judged in one pass:

* logins are reduced to one row per (email, event_date, UTC day) holding the latest time,
  and each such row is fanned out only to the run dates whose lookback it falls in
  (a bounded fan-out: lookback / spacing of the run dates, plus one);
* onboarding and the floor are the all-history minimum, valid for R when before R
  (the minimum over events before R equals the global minimum whenever that is before R);
* every roster row is paired with every run date by exploding the short list of dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.functions.columns import empty_frame, literal_rows, utc_date
from idlescope.operators import signals
from idlescope.policy import DEFAULT_POLICY, Policy


def month_starts(after: dt.date, through: dt.date) -> list[dt.date]:
    """First days of months strictly after `after` and not after `through`."""
    y, m = after.year, after.month
    out = []
    while True:
        m += 1
        if m == 13:
            y, m = y + 1, 1
        d = dt.date(y, m, 1)
        if d > through:
            return out
        out.append(d)


def candidates_at(roster: DataFrame, events: DataFrame, run_dates: list[dt.date],
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Candidates of a detection run at each run date, each over only the events before it.

    Columns: as_of, then the candidate columns."""
    activity = activity_at(roster, events, run_dates, policy)
    return activity.where(F.col("days_inactive") >= F.lit(policy.inactivity_days))


def activity_at(roster: DataFrame, events: DataFrame, run_dates: list[dt.date],
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """User activity of every roster row at each run date, over only the events before it.

    Columns: as_of, then the candidate columns."""
    policy.validate()
    runs = sorted(set(run_dates))
    if not runs:
        return empty_frame(
            roster.sparkSession,
            "as_of DATE, email STRING, user_id STRING, last_login_ts TIMESTAMP, onboarded_ts TIMESTAMP, "
            "never_logged_in BOOLEAN, effective_last_activity TIMESTAMP, days_inactive INT",
        )
    run_array = F.array(*[F.lit(d) for d in runs])
    lookback = policy.lookback_days
    earliest = runs[0] - dt.timedelta(days=lookback)
    daily = (
        signals.counted_logins(events, policy, None)
        .where(F.col("event_date") >= F.lit(earliest))
        .groupBy("email", "event_date", utc_date("event_time").alias("day"))
        .agg(F.max("event_time").alias("ts"))
    )
    in_window = F.filter(
        run_array, lambda r: (r > F.col("day")) & (F.date_sub(r, lookback) <= F.col("event_date"))
    )
    last = (
        daily.select("email", "ts", F.explode(in_window).alias("as_of"))
        .groupBy("email", "as_of")
        .agg(F.max("ts").alias("last_login_ts"))
    )
    onboarded = signals.first_provisioning(events, policy).withColumnRenamed("onboarded_ts", "first_onboarded")
    floor = signals.audit_floor(events, policy).scalar()
    pairs = roster.select("email", "user_id", F.explode(run_array).alias("as_of"))
    j = pairs.join(last, ["email", "as_of"], "left").join(onboarded, "email", "left")
    onboarded_then = F.when(utc_date("first_onboarded") < F.col("as_of"), F.col("first_onboarded"))
    floor_then = F.when(utc_date(floor) < F.col("as_of"), floor)
    effective = F.coalesce(F.col("last_login_ts"), onboarded_then, floor_then)
    out = j.select(
        "as_of",
        "email",
        "user_id",
        "last_login_ts",
        onboarded_then.alias("onboarded_ts"),
        F.col("last_login_ts").isNull().alias("never_logged_in"),
        effective.alias("effective_last_activity"),
        F.datediff(F.col("as_of"), utc_date(effective)).alias("days_inactive"),
    )
    return out


def dormancy_trend(flagged_by_run: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Per run date: flagged, never-logged-in and floor-based counts (zeros included)."""
    spark = flagged_by_run.sparkSession
    runs = literal_rows(spark, "as_of", sorted(set(run_dates)), "date")
    counts = flagged_by_run.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("flagged"),
        F.count_if("never_logged_in").alias("never_logged_in"),
        F.count_if(F.col("last_login_ts").isNull() & F.col("onboarded_ts").isNull()).alias("floor_based"),
    )
    return runs.join(counts, "as_of", "left").select(
        "as_of", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("flagged", "never_logged_in", "floor_based")]
    )
