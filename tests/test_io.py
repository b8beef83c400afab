"""Sources and sinks: JDBC range scans, CSV dimensions, Parquet overwrite and day replacement."""

from __future__ import annotations

import os
import time
from collections import Counter

from pyspark.sql import functions as F
from runway.plans import enrichment, tracking
from runway.plans.artifacts import fetch_files
from tests.oracle import assert_same, norm

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", "pushDownPredicate": "false"}


def _derby(spark, folder, name):
    url = f"jdbc:derby:memory:{name};create=true"
    (spark.read.parquet(folder + "/flights.parquet").write.mode("overwrite").format("jdbc")
     .option("url", url).option("dbtable", "FLIGHTS").option("driver", DERBY["driver"]).save())
    return url


def test_overwrite_removes_earlier_content(spark, sf_small, scratch):
    target = scratch + "/t"
    spark.range(5).write.parquet(target)
    out = enrichment.parquet_overwrite(spark, sf_small, target)
    assert_same(out, sf_small, enrichment.ENRICHED_FLIGHTS_SQL)


def test_cached_reuse_counts_once_and_releases(spark, sf_small, scratch):
    row = enrichment.cached_reuse(spark, sf_small, scratch + "/c").collect()[0]
    assert row["rows_written"] == row["rows_counted"] > 0
    assert spark.read.parquet(scratch + "/c").count() == row["rows_written"]
    assert not spark.sparkContext._jsc.sc().getPersistentRDDs().size()


def test_replace_days_leaves_other_days(spark, sf_small, scratch):
    target = scratch + "/by_day"
    enrichment.enrich_replace_days(spark, sf_small, target)
    before = Counter(r["day"] for r in spark.read.parquet(target).collect())
    again = enrichment.enrich_replace_days(spark, sf_small, target, days=[3, 4])
    after = Counter(r["day"] for r in again.collect())
    assert after == before
    assert_same(again, sf_small, enrichment.ENRICHED_DAYS_SQL)


def test_quarantine_writes_clean_and_rejected_folders(spark, odd_dir, scratch):
    out = enrichment.flights_quarantine(spark, odd_dir, scratch + "/q")
    valid = spark.read.parquet(scratch + "/q/status=valid").count()
    rejected = spark.read.parquet(scratch + "/q/status=rejected")
    assert valid + rejected.count() == out.count()
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_fetch_copies_existing_files_and_reports_missing(spark, sf_small, scratch):
    resolved = tracking.fetch_latest_model(spark, sf_small).where(
        F.col("model_path").isNotNull()).limit(2).collect()
    store, dest = scratch + "/store", scratch + "/dest"
    first = resolved[0]
    # A made-up artifact store holding the files of the first resolved model only.
    for rel, text in ((first["model_path"], b"model bytes"), (first["requirements_path"], b"numpy\n")):
        os.makedirs(os.path.dirname(store + rel), exist_ok=True)
        with open(store + rel, "wb") as fh:
            fh.write(text)
    rows = spark.createDataFrame([tuple(r) for r in resolved], tracking.fetch_latest_model(
        spark, sf_small).schema)
    missing = fetch_files(rows, store, dest)
    with open(dest + first["model_path"], "rb") as fh:
        assert fh.read() == b"model bytes"
    assert {(m["name"], m["version"]) for m in missing} == {(r["name"], r["version"]) for r in resolved[1:]}
    assert all(len(m["missing"]) == 2 for m in missing)
    assert norm(1.0) == 1.0


def test_versions_without_a_stored_path_are_reported_missing(spark, scratch):
    with open(scratch + "/other.bin", "wb") as fh:
        fh.write(b"made-up content")
    rows = spark.createDataFrame([("m", 1, None, None)], "name string, version int, model_path string, requirements_path string")
    (missing,) = fetch_files(rows, scratch, scratch)
    assert (missing["name"], missing["version"], len(missing["missing"])) == ("m", 1, 2)


def test_replace_days_empties_a_chosen_day_without_rows(spark, sf_small, scratch):
    target = scratch + "/by_day"
    enrichment.enrich_replace_days(spark, sf_small, target)
    sample = spark.read.parquet(target).where("day = 3").limit(2)
    # Made-up earlier rows of a day (99) that the new data never has.
    sample.withColumn("day", F.lit(99)).select(*spark.read.parquet(target).columns) \
        .write.mode("append").partitionBy("day").parquet(target)
    assert spark.read.parquet(target).where("day = 99").count() == 2
    out = enrichment.enrich_replace_days(spark, sf_small, target, days=[3, 99])
    assert out.where("day = 99").count() == 0
    assert_same(out, sf_small, enrichment.ENRICHED_DAYS_SQL)
