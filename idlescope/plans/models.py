"""Jobs for the learned and heuristic signals: dormancy forecast, login-like actions,
unusual sign-ins and identity resolution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlescope.functions.columns import utc_date
from idlescope.operators import backfill, models, signals
from idlescope.plans.publish import publish
from idlescope.plans.review import Review
from idlescope.policy import DEFAULT_POLICY, Policy


def training_dates(r: Review, horizon_days: int) -> list[dt.date]:
    """Month starts after the history begins whose outcome, horizon days later, is known."""
    row = signals.audit_floor(r.events(), r.policy).select(utc_date("audit_start_ts")).first()
    if row is None or row[0] is None:
        return []
    return backfill.month_starts(row[0], r.as_of - dt.timedelta(days=horizon_days))


def dormancy_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                      policy: Policy = DEFAULT_POLICY, horizon_days: int = 30) -> DataFrame:
    """Probability that each enabled, currently unflagged account is flagged within the
    next `horizon_days`, learned by back-testing monthly reviews over the log itself.

    Publishes the fitted model (flag rate per evidence basis and 10-day idle bucket)."""
    r = Review.open(spark, tables_dir, as_of, policy)
    dates = training_dates(r, horizon_days)
    training = models.forecast_training_rows(r.roster(), r.events(), dates, horizon_days, policy)
    model = publish(models.fit_forecast(training), "dormancy_forecast_model", r.namespace)
    return models.apply_forecast(r.activity(), model, horizon_days, policy)


def _events_with_context(r: Review) -> DataFrame:
    """Flat events plus the raw parameters, caller address and client of each event."""
    audit = r.audit()
    return audit.select(
        *[F.col(c) for c in ("event_id", "workspace_id", "event_time", "event_date", "service_name", "action_name")],
        F.col("user_identity.email").alias("actor_email"),
        F.col("request_params").getItem("targetUserName").alias("target_user_name"),
        F.col("response.status_code").alias("status_code"),
        "request_params",
        "source_ip_address",
        "user_agent",
    )


def login_action_classifier(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Profile every action of the audited service and suggest unclassified actions that
    behave like the configured logins (a sign-in the login list would miss)."""
    r = Review(spark, tables_dir, policy=policy)
    return models.classify_actions(models.action_profiles(_events_with_context(r), policy), policy)


def anomalous_login_detection(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Score every successful login (whole log) for a new address, a new client and a
    long gap since the account's previous login."""
    r = Review(spark, tables_dir, policy=policy)
    logins = signals.counted_logins(_events_with_context(r), policy, None).dropDuplicates(["event_id"])
    return models.score_logins(logins.select("event_id", "email", "event_time", "source_ip_address", "user_agent"))


def identity_resolution(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Group directory accounts, HR records and audit identities into people."""
    r = Review(spark, tables_dir, policy=policy)
    records, edges = models.identity_edges(r.directory(), r.table("hr_starts"), r.audit(), policy)
    return models.resolve_identities(records, edges)
