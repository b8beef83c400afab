"""Fetch the stored files of resolved model versions from an artifact store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F


def copy_file(source: str, target: str) -> bool:
    """Copy one file between paths or URIs; False when there is no such file.

    The file appears at ``target`` whole: a task that is stopped or runs twice leaves no part of it there.
    """
    store, path = fs.FileSystem.from_uri(source)
    if store.get_file_info(path).type != fs.FileType.File:
        return False
    dest, final = fs.FileSystem.from_uri(target)
    folder, _, name = final.rpartition("/")
    dest.create_dir(folder)
    partial = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with store.open_input_stream(path) as read, dest.open_output_stream(partial) as write:
        while block := read.read(8 << 20):
            write.write(block)
    dest.move(partial, final)
    return True


def fetch_files(resolved: DataFrame, artifact_root: str, dest: str) -> list:
    """Copy ``model_path`` and ``requirements_path`` of each resolved row from ``artifact_root`` to ``dest``.

    Tasks copy the files; none passes through the driver, and files that no row names aren't read. Both
    folders are absolute paths or URIs (file, s3, hdfs) that every executor reaches. Returns the rows of
    versions with a missing file or without a stored path, with the missing paths.
    """
    source_root, dest_root = artifact_root.rstrip("/"), dest.rstrip("/")

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            copied = [rel is not None and copy_file(source_root + rel, dest_root + rel) for rel in batch["rel"]]
            yield batch[[not done for done in copied]]

    wanted = resolved.select("name", "version", F.explode(F.array("model_path", "requirements_path")).alias("rel"))
    absent = wanted.repartition("name", "version", "rel").mapInPandas(copy, wanted.schema)
    return (absent.groupBy("name", "version")
            .agg(F.collect_list(F.coalesce("rel", F.lit("no stored path"))).alias("missing")).collect())
