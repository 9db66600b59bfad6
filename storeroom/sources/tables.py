"""Publishing model results as tables.

A model result is written once into a fresh folder named for the run, and
only after the write has committed does the catalog name stand for it. So a
reader sees either the previous complete result or the new complete one,
never a half-written table, and a rerun replaces the table whole instead of
appending to it. Earlier runs' folders are left in place for the operator's
retention policy; nothing here deletes data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_run_id() -> str:
    """Sortable, unique identifier of one build run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _quote(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def point_table(spark: SparkSession, name: str, path: str, file_format: str = "parquet") -> None:
    """Let ``name`` stand for the files in ``path``, with their columns and types.

    One statement replaces location and column list together. An external table
    that holds the name gives it up, and its files stay; a managed table would
    lose its data and is refused.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "MANAGED":
            raise ValueError(f"{name} is a managed table; drop or rename it before publishing under its name")
        if kind != "VIEW":
            spark.sql(f"DROP TABLE {_quote(name)}")
    escaped = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT * FROM {file_format}.`{escaped}`")


def publish_table(
    df: DataFrame,
    name: str,
    root: str,
    run_id: str,
    *,
    database: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``df`` as table ``name`` for this run and return the written table."""
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}/run={run_id}"
    df.write.format(file_format).mode("errorifexists").save(path)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    qualified = f"{database}.{name}" if database else name
    point_table(spark, qualified, path, file_format)
    return spark.read.table(qualified)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for this session without writing it.

    Like a SQL view, the result is recomputed on every read; downstream models
    and ad-hoc SQL can address it as ``spark.table(name)``.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
