"""Access to the named Parquet tables of a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.sources.commits import committed_folders


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table. Column pruning and filters reach the Parquet scan.

    Where tables are written in commits, only committed rows are read.
    """
    folders = committed_folders(spark, tables_dir.rstrip("/"), name)
    return spark.read.parquet(*(folders or [table_path(tables_dir, name)]))
