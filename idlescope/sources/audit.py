"""The audit log as flat events.

Operators read events through one flat shape so that the live log, the delivered archive
and their merge are interchangeable inputs:

    event_id, workspace_id, event_time, event_date, service_name, action_name,
    actor_email, target_user_name, status_code

Nested fields are projected, not copied: Catalyst prunes the struct fields and the map
column a query does not use, so a login scan never reads `request_params`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAT_EVENT_COLUMNS = (
    "event_id",
    "workspace_id",
    "event_time",
    "event_date",
    "service_name",
    "action_name",
    "actor_email",
    "target_user_name",
    "status_code",
)


def flat_events(audit_events: DataFrame) -> DataFrame:
    """Project the live audit log (nested user_identity, request_params, response) to flat events."""
    return audit_events.select(
        "event_id",
        "workspace_id",
        "event_time",
        "event_date",
        "service_name",
        "action_name",
        F.col("user_identity.email").alias("actor_email"),
        F.col("request_params").getItem("targetUserName").alias("target_user_name"),
        F.col("response.status_code").alias("status_code"),
    )
