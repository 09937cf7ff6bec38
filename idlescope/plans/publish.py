"""Publishing result tables.

A published table is a folder under the output root with one subfolder for each version.
Publishing writes a new version, which counts from the moment Spark marks it as complete, and
returns exactly that version. A failed, interrupted or overlapping run therefore never damages
what others read. Older versions stay until the table's owner removes them.

The output root is the session setting `spark.idlescope.output.dir`, else the folder
`idlescope` under Spark's warehouse directory; both are shared storage on a cluster.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.idlescope.output.dir"


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "idlescope")


def table_location(spark: SparkSession, name: str, namespace: str = "dormancy") -> str:
    return os.path.join(output_root(spark), namespace, name)


def publish(df: DataFrame, name: str, namespace: str = "dormancy", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the table `namespace.name` with the rows of df and return the stored rows."""
    return write_version(df, table_location(df.sparkSession, name, namespace), partition_by)


def write_version(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Add a version to the table at `path` and return it; df may read an earlier one."""
    return df.sparkSession.read.parquet(store_version(df, path, partition_by))


def store_version(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Add a version to the table at `path`; returns its folder."""
    version = f"{path}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(version)
    return version


def current_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of the table at `path`; None if there is none yet."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    versions = sorted(mark.getPath().getParent().toString() for mark in found)
    return spark.read.parquet(versions[-1]) if versions else None


def publish_to_catalog(df: DataFrame, table: str) -> DataFrame:
    """Replace a catalog table `schema.name` (creating the schema if needed) and return it.

    A run that fails, stops or overlaps another leaves the table whole, with its earlier or its new
    rows, and readers that have begun finish on the rows they began with."""
    replace_catalog_tables(df.sparkSession, {table: store_for_catalog(df, table)})
    return df.sparkSession.table(table)


def store_for_catalog(df: DataFrame, table: str) -> str:
    """Store all rows in a new folder, beside those of the table's earlier versions; returns the folder.

    Refuses rows whose columns are not those of the table, as the table keeps its columns."""
    spark = df.sparkSession
    schema, _, name = table.rpartition(".")
    schema = schema or spark.catalog.currentDatabase()
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema)", args={"schema": schema})
    if spark.catalog.tableExists(table):
        given, own = ([(f.name, f.dataType) for f in x.schema.fields] for x in (df, spark.table(table)))
        if given != own:
            raise ValueError(f"{table} has other columns; drop it first")
    return store_version(df, f"{spark.catalog.getDatabase(schema).locationUri}/{name}_versions")


def replace_catalog_tables(spark: SparkSession, folders: dict[str, str]) -> None:
    """Turn each catalog table to a folder of stored rows, by one change in the catalog for each."""
    for table, folder in folders.items():
        place = folder.replace("\\", "\\\\").replace("'", "\\'")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns}) USING parquet LOCATION '{place}'", args={"name": table})
        spark.sql(f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{place}'", args={"name": table})
        spark.catalog.refreshTable(table)


def read_published(spark: SparkSession, name: str, namespace: str = "dormancy") -> DataFrame | None:
    return current_version(spark, table_location(spark, name, namespace))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`; set under the output root only
    when the session leaves it unset (as in local tests)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = os.path.join(output_root(spark), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    return configured
