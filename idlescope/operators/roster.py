"""The roster of enabled accounts, from a directory export or from landed SCIM pages,
and the checks that catch a defective export before it is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROSTER_COLUMNS = ("email", "user_id")


def active_roster(directory: DataFrame) -> DataFrame:
    """Enabled accounts as (email, user_id).

    Only `active = true` is kept: false and null both drop. Rows with a null userName drop
    instead of failing the job. The email is the lower-cased userName with no trimming,
    and nothing is de-duplicated: two accounts whose names differ only in case stay two
    rows sharing one email.
    """
    return directory.where(F.col("active") & F.col("userName").isNotNull()).select(
        F.lower("userName").alias("email"), F.col("id").alias("user_id")
    )


def parsed_pages(pages: DataFrame, *more: str) -> DataFrame:
    """Landed pages with what their bodies are (an object, one with a list of users, and that list),
    and with the columns named in `more`."""
    body = F.try_parse_json("body")
    resources = F.try_variant_get(body, "$.Resources", "variant")
    return pages.select(
        *more,
        "page_id",
        "http_status",
        F.coalesce(F.schema_of_variant(body).startswith("OBJECT"), F.lit(False)).alias("is_object"),
        F.coalesce(F.schema_of_variant(resources).startswith("ARRAY"), F.lit(False)).alias("has_list"),
        F.try_variant_get(resources, "$", "array<variant>").alias("resources"),
    )


def roster_from_scim_pages(pages: DataFrame) -> DataFrame:
    """Roster from landed SCIM list responses, one row per listed enabled user.

    A body counts only when it is a JSON object whose `Resources` is an array, so throttled
    or gateway error pages and non-JSON text add nothing while the other pages are still
    read. A user is kept when `active` is absent or JSON true (explicit null or false drops
    it). An absent userName becomes '' and a JSON-null userName drops the user. A page that
    landed twice contributes twice; the roster is not de-duplicated.
    """
    users = (
        parsed_pages(pages)
        .where(F.col("is_object") & F.col("has_list"))
        .select(F.explode("resources").alias("u"))
    )
    active = F.try_variant_get("u", "$.active", "variant")
    name = F.try_variant_get("u", "$.userName", "variant")
    keep_active = active.isNull() | (
        (F.schema_of_variant(active) == "BOOLEAN")
        & F.try_variant_get(active, "$", "boolean")
    )
    keep_name = name.isNull() | ~F.is_variant_null(name)
    return users.where(keep_active & keep_name).select(
        F.lower(F.coalesce(F.try_variant_get(name, "$", "string"), F.lit(""))).alias("email"),
        F.try_variant_get("u", "$.id", "string").alias("user_id"),
    )


def page_problems(pages: DataFrame) -> DataFrame:
    """Landed pages that contribute no users: unreadable text, bodies without a user list,
    and empty lists (the normal last page is one of these)."""
    parsed = parsed_pages(pages)
    problem = (
        F.when(~F.col("is_object"), F.lit("unreadable"))
        .when(~F.col("has_list"), F.lit("no_user_list"))
        .when(F.size("resources") == 0, F.lit("empty_list"))
    )
    return (
        parsed.select("page_id", "http_status", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def roster_count_check(roster: DataFrame, expected_total: int | Column) -> DataFrame:
    """One row comparing the roster size with the account total the operator expects,
    which catches a directory listing that stopped early."""
    expected = (expected_total if isinstance(expected_total, Column) else F.lit(expected_total)).cast("bigint")
    return roster.agg(F.count(F.lit(1)).alias("roster_rows")).select(
        "roster_rows",
        expected.alias("expected_total"),
        (F.col("roster_rows") == expected).alias("matches"),
    )


def roster_case_duplicates(roster: DataFrame) -> DataFrame:
    """Emails held by two or more roster rows, with the ids of the accounts holding them."""
    return (
        roster.groupBy("email")
        .agg(F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("accounts") > 1)
    )


def directory_export_validation(directory: DataFrame) -> DataFrame:
    """Six defect counts over a directory export, one row per check (zero allowed).

    null_user_name, no_at_sign, untrimmed, null_active: per-row tests.
    case_duplicate: rows whose lower-cased name is shared with a row of another id.
    duplicate_id: rows whose id occurs more than once.
    """
    name = F.col("userName")
    per_row = directory.agg(
        F.count_if(name.isNull()).alias("null_user_name"),
        F.count_if(name.isNotNull() & ~name.contains("@")).alias("no_at_sign"),
        F.count_if(name != F.trim(name)).alias("untrimmed"),
        F.count_if(F.col("active").isNull()).alias("null_active"),
    ).select(
        F.expr(
            "stack(4, 'null_user_name', null_user_name, 'no_at_sign', no_at_sign, "
            "'untrimmed', untrimmed, 'null_active', null_active) AS (check_name, failing_rows)"
        )
    )
    case_dup = (
        directory.where(name.isNotNull())
        .groupBy(F.lower(name).alias("k"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids"))
        .agg(F.coalesce(F.sum(F.when(F.col("ids") > 1, F.col("n"))), F.lit(0)).alias("failing_rows"))
        .select(F.lit("case_duplicate").alias("check_name"), "failing_rows")
    )
    dup_id = (
        directory.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("failing_rows"))
        .select(F.lit("duplicate_id").alias("check_name"), "failing_rows")
    )
    return per_row.unionByName(case_dup).unionByName(dup_id).select(
        "check_name", F.col("failing_rows").cast("bigint").alias("failing_rows")
    )


BLOCKING_DIRECTORY_CHECKS = ("null_user_name", "duplicate_id")


def directory_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Accounts whose (userName, active) changed between two exports, or that are in only one.

    change is the first that applies: added, removed, deactivated, reactivated, renamed, other.
    """
    b = before.select(F.col("id"), F.col("userName").alias("ub"), F.col("active").alias("ab"), F.lit(True).alias("in_b"))
    a = after.select(F.col("id"), F.col("userName").alias("ua"), F.col("active").alias("aa"), F.lit(True).alias("in_a"))
    j = b.join(a, "id", "full_outer")
    in_b = F.coalesce(F.col("in_b"), F.lit(False))
    in_a = F.coalesce(F.col("in_a"), F.lit(False))
    same = F.col("ub").eqNullSafe(F.col("ua")) & F.col("ab").eqNullSafe(F.col("aa"))
    change = (
        F.when(~in_b, F.lit("added"))
        .when(~in_a, F.lit("removed"))
        .when(F.col("ab").eqNullSafe(F.lit(True)) & F.col("aa").eqNullSafe(F.lit(False)), F.lit("deactivated"))
        .when(F.col("aa").eqNullSafe(F.lit(True)) & ~F.col("ab").eqNullSafe(F.lit(True)), F.lit("reactivated"))
        .when(~F.col("ub").eqNullSafe(F.col("ua")), F.lit("renamed"))
        .otherwise(F.lit("other"))
    )
    return j.where(~(in_b & in_a & same)).select(
        "id",
        change.alias("change"),
        F.col("ub").alias("user_name_before"),
        F.col("ua").alias("user_name_after"),
        F.col("ab").alias("active_before"),
        F.col("aa").alias("active_after"),
    )


__all__ = [
    "active_roster",
    "roster_from_scim_pages",
    "page_problems",
    "roster_count_check",
    "roster_case_duplicates",
    "directory_export_validation",
    "directory_changes",
]
