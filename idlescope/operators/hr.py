"""Comparing audit evidence with HR employment records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.functions.columns import utc_date
from idlescope.operators import signals


def hr_onboarding_gap(roster: DataFrame, onboarded: DataFrame, hr: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Roster accounts whose audit onboarding and HR start differ by more than max_gap_days.

    gap_days counts calendar days (UTC) from the HR start to the onboarding event."""
    starts = signals.hr_start(hr).withColumnRenamed("hr_start_ts", "hire_ts")
    gap = F.datediff(utc_date("onboarded_ts"), utc_date("hire_ts"))
    return (
        roster.select("email", "user_id")
        .join(onboarded, "email")
        .join(starts, "email")
        .select("email", "user_id", "onboarded_ts", "hire_ts", gap.alias("gap_days"))
        .where(F.abs("gap_days") > F.lit(max_gap_days))
    )


def latest_hr_record(hr: DataFrame) -> DataFrame:
    """Per lower-cased work email, the record with the latest start (ties: the greater
    employee_id), so a rehire's current record wins over the ended one."""
    latest = F.struct("hire_ts", "employee_id")
    return (
        hr.where(F.col("work_email").isNotNull())
        .groupBy(F.lower("work_email").alias("email"))
        .agg(F.max_by(F.struct("end_date", "employee_id", "hire_ts"), latest).alias("rec"))
        .select("email", F.col("rec.end_date").alias("end_date"))
    )


def leavers_still_active(activity: DataFrame, hr: DataFrame, as_of: dt.date) -> DataFrame:
    """Enabled accounts whose owner left before the review date according to HR."""
    ended = latest_hr_record(hr).where(F.col("end_date") < F.lit(as_of))
    return activity.join(ended, "email").select(
        "email",
        "user_id",
        "end_date",
        F.datediff(F.lit(as_of), F.col("end_date")).alias("days_since_end"),
        "last_login_ts",
        "days_inactive",
    )
