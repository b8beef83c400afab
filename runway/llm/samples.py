"""Bounded samples of labelled rows, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_of(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` of the rows (all, if there are fewer), chosen by a hash of ``key`` alone.

    Each task decides about its own rows: nothing is sorted or gathered.
    """
    total = rows.count()
    return rows if total <= size else rows.where(F.pmod(F.xxhash64(key), F.lit(total)) < size)
