"""Several Parquet tables that are written as one: readers see a whole commit or nothing of it.

Each commit adds a folder ``commit=<id>`` to every table that it writes, and last of all a
marker, ``_commits/<id>``, in the folder that holds the tables. Rows without a marker are
what a stopped job left behind; ``runway.sources.tables.read_table`` passes over them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from runway.sources.keyed import _exists, _fs

MARKERS = "_commits"


def write_commit(tables: Mapping[str, DataFrame], store: str, commit: str) -> None:
    """Add the rows of each named table to ``store``, all of them or none."""
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{store}/{name}.parquet/commit={commit}")
    spark = next(iter(tables.values())).sparkSession
    fs, marker = _fs(spark, f"{store}/{MARKERS}/{commit}")
    fs.create(marker).close()


def committed_folders(spark: SparkSession, store: str, name: str) -> list[str] | None:
    """The folders of a table's committed rows; None if ``store`` isn't written in commits."""
    if not _exists(spark, f"{store}/{MARKERS}"):
        return None
    fs, markers = _fs(spark, f"{store}/{MARKERS}")
    folders = [f"{store}/{name}.parquet/commit={m.getPath().getName()}" for m in fs.listStatus(markers)]
    return [folder for folder in folders if _exists(spark, folder)]
