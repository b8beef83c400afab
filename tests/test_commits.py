"""A commit over several tables is seen whole or not at all, wherever it stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runway.sources import commits
from runway.sources.tables import read_table

TABLES = ("nodes", "versions", "runs")


def test_a_stop_between_any_two_writes_leaves_nothing_to_see(spark, scratch, monkeypatch):
    rows = spark.range(3)
    commits.write_commit({name: rows for name in TABLES}, scratch, "first")
    for stopped in TABLES:
        tables = {name: rows.select(F.raise_error(F.lit("stopped")).cast("bigint").alias("id")) if name == stopped else rows for name in TABLES}
        with pytest.raises(Exception, match="stopped"):
            commits.write_commit(tables, scratch, f"stopped-at-{stopped}")
        assert [read_table(spark, scratch, name).count() for name in TABLES] == [3, 3, 3]
    commits.write_commit({name: rows for name in TABLES}, scratch, "stopped-at-runs")  # the same commit again, now whole
    assert [read_table(spark, scratch, name).count() for name in TABLES] == [6, 6, 6]
