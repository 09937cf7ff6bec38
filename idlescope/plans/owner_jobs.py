"""Review lists for the people who can judge a dormant account: group owners and owning teams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlescope.functions.columns import evidence_basis, utc_date
from idlescope.operators import signals
from idlescope.plans.publish import publish
from idlescope.plans.review import Review
from idlescope.policy import DEFAULT_POLICY, Policy


def group_owner_digest(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per group owner, group and flagged member, stored in a folder for each owner.

    Owners are trimmed and lower-cased; a group without one keeps its rows under owner ''. Each of a
    group's owners gets all its flagged members, once however often a group or an owner is listed."""
    r = Review.open(spark, tables_dir, as_of, policy)
    groups = r.directory().select(F.col("id").alias("user_id"), F.explode("groups").alias("group_name")).dropna().distinct()
    owners = r.table("group_owners").select("group_name", F.lower(F.trim("owner_email")).alias("owner")).where("owner != ''").distinct()
    flagged = r.candidates().withColumn("basis", evidence_basis())
    rows = flagged.join(groups, "user_id").join(owners, "group_name", "left").select(
        F.coalesce("owner", F.lit("")).alias("owner"), "group_name", "email", "user_id", "basis", "last_login_ts", "days_inactive"
    )
    # An empty text is no folder name, so the folders have a column of their own.
    listed = rows.withColumn("review_list", F.when(F.col("owner") == "", "no-owner").otherwise(F.col("owner"))).repartition("review_list")
    return publish(listed, "group_owner_digest", r.namespace, partition_by=("review_list",)).drop("review_list")


GROUP_MEMBERS_BY_OWNER_SQL = """
SELECT DISTINCT coalesce(o.owner, '') AS owner, g.group_name, f.email, f.user_id,
       CASE WHEN f.last_login_ts IS NOT NULL THEN 'login' WHEN f.onboarded_ts IS NOT NULL THEN 'onboarding' ELSE 'floor' END AS basis,
       f.last_login_ts, f.days_inactive
FROM ({candidates}) f
JOIN (SELECT id, unnest(groups) AS group_name FROM directory_users) g ON g.id = f.user_id AND g.group_name IS NOT NULL
LEFT JOIN (SELECT group_name, lower(trim(owner_email)) AS owner FROM group_owners WHERE trim(owner_email) <> '') o USING (group_name)
"""


def dormant_service_principal_owners(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Enabled service principals idle for the threshold or never used, with their owning team.

    Any event counts as use. A principal that never acted is judged by its creation, else by the
    start of the log."""
    r = Review.open(spark, tables_dir, as_of, policy)
    seen = r.audit().groupBy(F.lower("user_identity.email").alias("_actor")).agg(F.max("event_time").alias("last_seen"))
    floor = signals.audit_floor(r.events(), policy).scalar()
    principals = r.table("service_principals").where("active").withColumn("_actor", F.lower("application_id"))
    last = principals.join(seen, "_actor", "left").withColumn("effective_last_activity", F.coalesce("last_seen", "created_at", floor))
    idle = F.datediff(F.lit(r.as_of), utc_date("effective_last_activity"))
    return last.withColumn("days_inactive", idle).where(F.col("days_inactive") >= policy.inactivity_days).select(
        "sp_id", "application_id", "display_name", "owner_team", "last_seen", "effective_last_activity", "days_inactive"
    )


IDLE_SERVICE_PRINCIPALS_SQL = """
SELECT * FROM (
  SELECT sp_id, application_id, display_name, owner_team, last_seen, since AS effective_last_activity,
         CAST((SELECT CAST(max(timezone('UTC', exported_at)) AS DATE) FROM directory_users) - CAST(timezone('UTC', since) AS DATE) AS INTEGER) AS days_inactive
  FROM (
    SELECT p.*, e.last_seen, coalesce(e.last_seen, p.created_at, (SELECT min(event_time) FROM audit_events WHERE service_name = 'accounts')) AS since
    FROM service_principals p
    LEFT JOIN (SELECT lower(user_identity.email) AS actor, max(event_time) AS last_seen FROM audit_events GROUP BY 1) e ON e.actor = lower(p.application_id)
    WHERE p.active
  )
) WHERE days_inactive >= 90
"""
