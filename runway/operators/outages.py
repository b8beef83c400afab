"""Spells in which a deployment answered requests only with errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def outages(outcomes: DataFrame) -> DataFrame:
    """One row per longest run of failed requests of a deployment, in order of ``ts`` and ``request_id``.

    ``outcomes`` has deployment, ts, request_id and error (NULL: answered). ``recovered_ts`` is the arrival of
    the first request answered afterwards, NULL while there is none.

    Runs are found hour by hour. Only the first and last run of an hour can go on in another one, so at most
    two rows an hour are put in order for the whole deployment, however many requests it gets.
    """
    rows = outcomes.select("deployment", F.date_trunc("hour", "ts").alias("hour"), "ts", "request_id", "error",
                           F.col("error").isNotNull().alias("failed"))
    arrival = Window.partitionBy("deployment", "hour").orderBy("ts", "request_id")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    turns = rows.withColumn("turn", (F.col("failed") != F.lag("failed").over(arrival)).cast("int"))
    runs = (turns.withColumn("run", F.coalesce(F.sum("turn").over(arrival.rowsBetween(*so_far)), F.lit(0)))
            .groupBy("deployment", "hour", "run", "failed")
            .agg(F.min(F.struct("ts", "request_id", "error")).alias("first"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("requests")))
    runs = runs.withColumn("next_ts", F.lead("first.ts").over(Window.partitionBy("deployment", "hour").orderBy("run")))
    within = (F.col("run") > 0) & F.col("next_ts").isNotNull()

    # A later run of an hour follows one of the other kind, so it never continues what was before it.
    hours = Window.partitionBy("deployment").orderBy("hour", "run")
    begins = (F.col("run") > 0) | F.coalesce(F.col("failed") != F.lag("failed").over(hours), F.lit(True))
    whole = (runs.where(~within).withColumn("begins", begins.cast("int"))
             .withColumn("run", F.sum("begins").over(hours.rowsBetween(*so_far)))
             .groupBy("deployment", "run", "failed")
             .agg(F.min("first").alias("first"), F.max("last_ts").alias("last_ts"), F.sum("requests").alias("requests"),
                  F.max("next_ts").alias("next_ts")))
    following = F.lead("first.ts").over(Window.partitionBy("deployment").orderBy("run"))
    whole = whole.withColumn("next_ts", F.coalesce("next_ts", following))
    columns = ["deployment", "failed", "first", "last_ts", "requests", "next_ts"]
    return runs.where(within).select(*columns).union(whole.select(*columns)).where("failed").select(
        "deployment", F.col("first.ts").alias("first_ts"), F.col("first.request_id").alias("first_request_id"), "last_ts",
        "requests", F.col("first.error").alias("first_error"), F.col("next_ts").alias("recovered_ts"))
