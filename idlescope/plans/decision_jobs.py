"""Evidence for the operator's decisions: changing a policy, trusting the archive, disabling an
account, starting the next wave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idlescope.functions.columns import is_human, utc_date
from idlescope.operators import actions, detection, review, signals
from idlescope.plans import action_jobs
from idlescope.plans.publish import checkpoint_root
from idlescope.plans.review import Review
from idlescope.policy import DEFAULT_POLICY, Policy
from idlescope.sources import archive

STRICTER_POLICY = DEFAULT_POLICY.replace(inactivity_days=60, login_actions=(*DEFAULT_POLICY.login_actions, "webauthnLogin"))

#: What an archived event must share with its live copy.
COMPARED = ("event_time", "workspace_id", "action_name", "actor_email", "target_user_name", "status_code")


def policy_change_impact(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                         policy: Policy = DEFAULT_POLICY, proposed: Policy = STRICTER_POLICY) -> DataFrame:
    """Accounts that only one of two policies flags: they would enter or leave the candidate list."""
    r = Review.open(spark, tables_dir, as_of, policy)
    current = r.activity().select("email", "user_id", F.col("days_inactive").alias("days_current"))
    both = detection.user_activity(current, r.events(), r.as_of, proposed).withColumnRenamed("days_inactive", "days_proposed")
    was = F.coalesce(F.col("days_current") >= policy.inactivity_days, F.lit(False))
    becomes = F.coalesce(F.col("days_proposed") >= proposed.inactivity_days, F.lit(False))
    change = F.when(becomes, "enters").otherwise("leaves").alias("change")
    return both.where(was != becomes).select("email", "user_id", change, "days_current", "days_proposed")


def dormancy_spells(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every time that a person went without a counted login for the threshold, over the whole log.

    A spell that nobody ended yet has no returned_on and is measured up to the review date."""
    r = Review.open(spark, tables_dir, as_of, policy)
    counted = signals.in_service(policy) & signals.is_login(policy) & signals.succeeded(policy) & is_human("actor_email")
    days = r.events().where(counted).select(F.lower("actor_email").alias("email"), F.col("event_date").alias("spell_start")).distinct()
    spells = days.withColumn("returned_on", F.lead("spell_start").over(Window.partitionBy("email").orderBy("spell_start")))
    idle = F.datediff(F.coalesce("returned_on", F.lit(r.as_of)), "spell_start")
    return spells.withColumn("idle_days", idle).where(F.col("idle_days") >= policy.inactivity_days)


def archive_reconciliation(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Events of the live log and of the delivered archive, day by day where the two overlap.

    An event counts on its live date, or on its earliest archived one if the live log lacks it. It
    conflicts if any of its archived lines differs from the live event."""
    r = Review(spark, tables_dir, policy=policy)
    checkpoint_root(spark)
    live = r.events().where(signals.in_service(policy))
    lines = archive.parse_delivered_lines(r.table("audit_deliveries")).where("valid").where(signals.in_service(policy))
    lines = lines.select("event_id", "event_date", F.struct(*COMPARED).alias("said")).checkpoint()
    spans = [source.agg(F.min("event_date"), F.max("event_date")).first() for source in (live, lines)]
    if None in (spans[0][0], spans[1][0]):
        spans = [(dt.date.max, dt.date.min)]
    first, last = max(s[0] for s in spans), min(s[1] for s in spans)

    # All lines of an event equal the live one exactly if the smallest and the largest do.
    archived = lines.groupBy("event_id").agg(F.min("event_date").alias("archive_date"), F.min("said").alias("low"), F.max("said").alias("high"))
    stored = live.groupBy("event_id").agg(F.min("event_date").alias("live_date"), F.min(F.struct(*COMPARED)).alias("said"))
    in_live, in_archive = F.col("live_date").isNotNull(), F.col("archive_date").isNotNull()
    differs = ~(F.col("low").eqNullSafe(F.col("said")) & F.col("high").eqNullSafe(F.col("said")))
    return (
        stored.join(archived, "event_id", "full_outer")
        .withColumn("event_date", F.coalesce("live_date", "archive_date"))
        .where(F.col("event_date").between(F.lit(first), F.lit(last)))
        .groupBy("event_date")
        .agg(
            F.count_if(in_live & in_archive).alias("in_both"),
            F.count_if(~in_archive).alias("live_only"),
            F.count_if(~in_live).alias("archive_only"),
            F.count_if(in_live & in_archive & differs).alias("conflicting"),
        )
    )


def rollout_gate(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outcomes of each deactivation wave, and whether the next one may start.

    It may once every account of this wave and of all before it is confirmed inactive."""
    waves = action_jobs.deactivation_waves(spark, tables_dir, as_of, policy)
    outcomes = actions.deactivation_readback(waves, Review(spark, tables_dir).table("directory_recheck")).select("user_id", "outcome")
    counted = waves.join(outcomes, "user_id").groupBy("wave").agg(
        F.count(F.lit(1)).alias("targets"),
        *(F.count_if(F.col("outcome") == name).alias(name) for name in ("confirmed", "still_active", "unknown")),
    )
    # Waves double in size, so this window holds a few dozen rows at most.
    return counted.withColumn("next_allowed", F.min(F.col("confirmed") == F.col("targets")).over(Window.orderBy("wave")))


def deactivation_review_dossier(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each deactivation target with its evidence and every known reason to doubt it."""
    r = Review.open(spark, tables_dir, as_of, policy)
    hired = utc_date("hire_ts") > F.lit(r.as_of - dt.timedelta(days=policy.inactivity_days))
    doubts = {
        "recent_hire": r.table("hr_starts").where(hired).select(F.lower("work_email").alias("email")),
        "safelist_near_miss": r.table("safelist_entries").select(F.trim(F.lower("email")).alias("trimmed")),
        "shared_email": r.roster().groupBy("email").count().where("count > 1").select("email"),
        "uncounted_activity": review.uncounted_activity(r.roster(), r.events(), r.as_of, policy).select("user_id"),
    }
    rows = action_jobs.deactivation_targets(spark, tables_dir, r.as_of, policy).withColumn("trimmed", F.trim("email"))
    for name, keys in doubts.items():
        rows = rows.join(keys.distinct().withColumn(name, F.lit(name)), keys.columns, "left")
    floor_only = F.when(F.col("last_login_ts").isNull() & F.col("onboarded_ts").isNull(), "floor_only")
    return rows.select(
        "email", "user_id", "last_login_ts", "onboarded_ts", "effective_last_activity", "days_inactive",
        F.array_compact(F.array(floor_only, *doubts)).alias("concerns"),
    )


def return_curve(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How likely people are to stay away longer, by length of absence (a Kaplan-Meier estimate).

    An absence runs between two days with a counted login; those still open on the review date count
    up to there. Lengths are days, so the last step handles one row for each day of the log at most."""
    r = Review.open(spark, tables_dir, as_of, policy)
    days = r.logins(with_lookback=False).where(F.col("event_date") <= F.lit(r.as_of)).select("email", "event_date").distinct()
    absences = days.withColumn("back", F.lead("event_date").over(Window.partitionBy("email").orderBy("event_date")))
    length = F.datediff(F.coalesce("back", F.lit(r.as_of)), "event_date").cast("int")
    lengths = absences.groupBy(length.alias("idle_days")).agg(F.count(F.lit(1)).alias("n"), F.count("back").alias("returned"))
    longest_first = Window.orderBy(F.desc("idle_days"))
    curve = lengths.withColumn("at_risk", F.sum("n").over(longest_first)).where(F.col("returned") > 0)
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("idle_days"))
    return curve.select("idle_days", "at_risk", "returned", stayed.alias("still_away"))
