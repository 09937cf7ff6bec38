"""Readers for directory data landed as files rather than tables.

A directory listing fetched page by page is often landed as one JSON file per response;
an export may arrive as JSON lines instead of Parquet. These readers turn both into the
frames the roster operators take, with declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlescope.sources.tables import DIRECTORY_USERS_SCHEMA


def landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per landed response file: page_id (the file path), http_status (unknown,
    null) and body (the whole file, however it is split into lines)."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("page_id"),
        F.lit(None).cast("int").alias("http_status"),
        F.col("value").alias("body"),
    )


def directory_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A directory export in Parquet or JSON lines, read with the declared export schema."""
    reader = spark.read.schema(DIRECTORY_USERS_SCHEMA)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unsupported export format: {fmt}")
