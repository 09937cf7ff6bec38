"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: dt.date) -> Column:
    """Timestamp literal for 00:00 UTC of a date, whatever the session time zone."""
    epoch_days = (day - dt.date(1970, 1, 1)).days
    return F.timestamp_micros(F.lit(epoch_days * _MICROS_PER_DAY))


def days_from(start: str | Column, end: dt.date | Column) -> Column:
    """Calendar days from the UTC date of a timestamp to a date (negative if later)."""
    end_col = F.lit(end) if isinstance(end, dt.date) else end
    return F.datediff(end_col, utc_date(start))


def is_human(name: str | Column) -> Column:
    """A person's identity holds an '@'; service principals and nulls do not."""
    return col(name).contains("@")


def actor_email() -> Column:
    return F.col("user_identity.email")


def status_code() -> Column:
    return F.col("response.status_code")


def target_user_name() -> Column:
    return F.col("request_params").getItem("targetUserName")


def email_domain(email: str | Column) -> Column:
    """Text after the last '@', or '' when there is none."""
    e = col(email)
    return F.when(e.contains("@"), F.substring_index(e, "@", -1)).otherwise(F.lit(""))


def evidence_basis() -> Column:
    """What an account's last activity rests on: a login, an onboarding event or the floor."""
    return (
        F.when(F.col("last_login_ts").isNotNull(), F.lit("login"))
        .when(F.col("onboarded_ts").isNotNull(), F.lit("onboarding"))
        .otherwise(F.lit("floor"))
    )


def active_patch_payload(value: str) -> Column:
    """SCIM PatchOp JSON that sets `active`; the value is the string "true" or "false"
    inside a one-element list, which is the shape the directory API accepts."""
    return F.to_json(
        F.struct(
            F.array(F.lit("urn:ietf:params:scim:api:messages:2.0:PatchOp")).alias("schemas"),
            F.array(
                F.struct(
                    F.lit("replace").alias("op"),
                    F.lit("active").alias("path"),
                    F.array(F.struct(F.lit(value).alias("value"))).alias("value"),
                )
            ).alias("Operations"),
        )
    )


def sorted_distinct(c: str | Column) -> Column:
    """Aggregate: the distinct non-null values of a column, sorted ascending."""
    return F.array_sort(F.collect_set(col(c)))


def literal_rows(spark: SparkSession, name: str, values, data_type: str) -> DataFrame:
    """A one-column frame of literal values, built inside the JVM (no Python workers):
    an array literal exploded over a one-row range."""
    array_type = f"array<{data_type}>"
    items = F.array(*[F.lit(v) for v in values]).cast(array_type) if values else F.array().cast(array_type)
    return spark.range(1).select(F.explode(items).alias(name))


def empty_frame(spark: SparkSession, ddl: str) -> DataFrame:
    """No rows with the given schema, built inside the JVM."""
    schema = StructType.fromDDL(ddl)
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
