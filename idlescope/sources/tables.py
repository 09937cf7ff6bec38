"""Readers for the landed input tables, each with a declared schema.

A tables folder holds one Parquet dataset per table, named `<table>.parquet` (a file or a
folder of part files, partitioned or not). Declaring the schema avoids inference, keeps
column types stable across deliveries and lets Spark prune columns and push filters into
the scan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlescope.functions.columns import utc_date

AUDIT_EVENTS_SCHEMA = (
    "event_id STRING, account_id STRING, workspace_id STRING, event_time TIMESTAMP, "
    "event_date DATE, service_name STRING, action_name STRING, "
    "user_identity STRUCT<email: STRING, subject_name: STRING>, "
    "request_params MAP<STRING, STRING>, "
    "response STRUCT<status_code: INT, error_message: STRING>, "
    "source_ip_address STRING, user_agent STRING, audit_level STRING"
)
AUDIT_DELIVERIES_SCHEMA = "file_path STRING, line_no INT, line STRING"
DIRECTORY_USERS_SCHEMA = (
    "id STRING, userName STRING, displayName STRING, active BOOLEAN, externalId STRING, "
    "groups ARRAY<STRING>, exported_at TIMESTAMP"
)
SCIM_USER_PAGES_SCHEMA = (
    "page_id BIGINT, start_index BIGINT, fetched_at TIMESTAMP, http_status INT, body STRING"
)
DIRECTORY_RECHECK_SCHEMA = "id STRING, userName STRING, active BOOLEAN, checked_at TIMESTAMP"
SAFELIST_ENTRIES_SCHEMA = "email STRING, reason STRING, added_by STRING, added_at TIMESTAMP"
HR_STARTS_SCHEMA = (
    "employee_id BIGINT, work_email STRING, hire_ts TIMESTAMP, end_date DATE, "
    "employment_type STRING, department STRING"
)
GROUP_OWNERS_SCHEMA = "assignment_id BIGINT, group_name STRING, owner_email STRING, assigned_at TIMESTAMP"
SERVICE_PRINCIPALS_SCHEMA = (
    "sp_id BIGINT, application_id STRING, display_name STRING, active BOOLEAN, owner_team STRING, "
    "created_at TIMESTAMP, exported_at TIMESTAMP"
)

SCHEMAS = {
    "group_owners": GROUP_OWNERS_SCHEMA,
    "service_principals": SERVICE_PRINCIPALS_SCHEMA,
    "audit_events": AUDIT_EVENTS_SCHEMA,
    "audit_deliveries": AUDIT_DELIVERIES_SCHEMA,
    "directory_users": DIRECTORY_USERS_SCHEMA,
    "scim_user_pages": SCIM_USER_PAGES_SCHEMA,
    "directory_recheck": DIRECTORY_RECHECK_SCHEMA,
    "safelist_entries": SAFELIST_ENTRIES_SCHEMA,
    "hr_starts": HR_STARTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def audit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "audit_events")


def audit_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "audit_deliveries")


def directory_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "directory_users")


def scim_user_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scim_user_pages")


def directory_recheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "directory_recheck")


def safelist_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "safelist_entries")


def hr_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hr_starts")


def export_date(directory: DataFrame) -> dt.date | None:
    """UTC date on which a directory export was taken (its latest exported_at).

    A review is dated on the day its roster was exported, so that accounts are judged
    against the roster they were read from. One scalar aggregate; only the date reaches
    the Spark driver.
    """
    row = directory.agg(F.max(utc_date("exported_at")).alias("d")).first()
    return row["d"] if row else None


def resolve_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> dt.date:
    """The review date: the one given, else the day the directory export was taken."""
    if as_of is not None:
        return as_of
    found = export_date(directory_users(spark, tables_dir))
    if found is None:
        raise ValueError("the directory export is empty; pass as_of explicitly")
    return found
