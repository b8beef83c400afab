"""Keyed Parquet tables that can be merged into again and again without doubling rows.

A load appends only rows whose key is not stored yet; loading the same rows again adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def append_new_keys(spark: SparkSession, rows: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Append the rows of ``rows`` whose ``keys`` are not yet in ``table`` (each key once)."""
    fresh = rows.dropDuplicates(list(keys))
    if _exists(spark, table):
        stored = spark.read.schema(rows.schema).parquet(table).select(*keys)
        fresh = fresh.join(stored, list(keys), "left_anti")
    fresh.write.mode("append").parquet(table)
