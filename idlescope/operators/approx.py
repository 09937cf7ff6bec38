"""Cheap estimates for very large logs: HyperLogLog++ distinct counts and
Greenwald-Khanna quantiles, both mergeable partial aggregates in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.operators import signals
from idlescope.policy import DEFAULT_POLICY, Policy

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error bound sits
# at five standard deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: 1/1000 of the row count.
QUANTILE_ACCURACY = 1000


def approx_daily_active_users(events: DataFrame, policy: Policy = DEFAULT_POLICY, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct human accounts with a counted login per day."""
    return (
        signals.counted_logins(events, policy, None)
        .groupBy("event_date")
        .agg(F.approx_count_distinct("email", rsd).cast("double").alias("active_users_estimate"))
    )


def approx_distinct_actors_by_action(events: DataFrame, policy: Policy = DEFAULT_POLICY, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct lower-cased actors per action of the audited service."""
    return (
        events.where(signals.in_service(policy) & F.col("actor_email").isNotNull())
        .groupBy("action_name")
        .agg(F.approx_count_distinct(F.lower("actor_email"), rsd).cast("double").alias("actors_estimate"))
    )


def approx_days_inactive_quantiles(activity: DataFrame, percentiles=(0.5, 0.9, 0.99),
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated quantiles of idle days across roster accounts; no rows on empty input."""
    values = activity.where(F.col("days_inactive").isNotNull())
    est = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("days_inactive", list(percentiles), accuracy).alias("q"),
    )
    rows = F.arrays_zip(F.array(*[F.lit(float(p)) for p in percentiles]).alias("percentile"), F.col("q").alias("days_inactive"))
    return (
        est.where(F.col("n") > 0)
        .select(F.inline(rows))
        .select(F.col("percentile").cast("double"), F.col("days_inactive").cast("int"))
    )
