"""Structured Streaming jobs over scoring requests arriving as files.

- ``stream_score``: stateless scoring into an append-only Parquet sink. The file sink
  and the checkpoint together give exactly-once output across restarts.
- ``timed_score``: the same scores written batch by batch, with the delay from each
  request's arrival to the moment its batch was stored.
- ``log_outcomes``: which requests failed, from which ``read_outages`` finds each spell of
  nothing but errors, whatever the order of arrival.
- ``payload_log``: every request and its response, one folder per micro-batch,
  replaced if the batch runs again after a failure, so no log row is lost or doubled.
- ``request_rate_windows``: requests per deployment and minute of arrival, with
  window state kept for rows up to six hours late (watermark), emitted in update mode.

The serving models are resolved once when a query is built and stay fixed for the
life of the query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from runway.operators import serving
from runway.operators.outages import outages

DELAY_SCHEMA = ("rows bigint, errors bigint, stored_at timestamp, least_delay double, "
                "median_delay double, greatest_delay double")
REQUEST_SCHEMA = "request_id bigint, ts timestamp, deployment string, payload string"


def request_stream(spark: SparkSession, source: str, schema: str = REQUEST_SCHEMA,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests read as a stream of Parquet files under ``source``, with a fixed schema."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def stream_score(requests: DataFrame, served: DataFrame, sink: str, checkpoint: str,
                 available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Score each request as it arrives; one sink row per matrix row or per invalid request."""
    rows = serving.scored_rows(serving.score_requests(requests, served))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def timed_score(requests: DataFrame, served: DataFrame, sink: str, checkpoint: str,
                available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Score requests as ``stream_score`` does, and note for each micro-batch how late its scores were stored.

    Scores go to ``sink/scores``, a folder per batch. When they are in place, one row about the batch
    goes to ``sink/batches`` (see ``read_score_delays``). Delays are measured while the scores are
    written, not in a second pass. A batch that runs again replaces both.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen = Observation("scored")
        arrival = F.unix_micros("ts")
        rows = serving.scored_rows(serving.score_requests(batch, served))
        (rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.count("error").alias("errors"), F.min(arrival).alias("first"),
                      F.max(arrival).alias("last"), F.percentile_approx(arrival, 0.5).alias("middle"))
         .write.mode("overwrite").parquet(f"{sink}/scores/batch_id={batch_id}"))
        stored = dt.datetime.now(dt.timezone.utc)
        found = seen.get
        if found["rows"]:
            now = int(stored.timestamp() * 1_000_000)
            delays = [(now - found[k]) / 1_000_000 for k in ("last", "middle", "first")]
            batch.sparkSession.createDataFrame([(found["rows"], found["errors"], stored, *delays)], DELAY_SCHEMA).coalesce(1) \
                .write.mode("overwrite").parquet(f"{sink}/batches/batch_id={batch_id}")

    writer = requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_score_delays(spark: SparkSession, sink: str) -> DataFrame:
    """Per micro-batch: rows scored, errors among them, when they were stored, and the least, median and
    greatest delay in seconds since their requests arrived."""
    return spark.read.schema(DELAY_SCHEMA + ", batch_id bigint").parquet(f"{sink}/batches").select("batch_id", *(c.split()[0] for c in DELAY_SCHEMA.split(", ")))


def log_outcomes(requests: DataFrame, served: DataFrame, sink: str, checkpoint: str,
                 available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Note of each request as it arrives whether it is answered or fails, and why (see ``read_outages``)."""
    outcomes = serving.score_requests(requests, served).select("deployment", "ts", "request_id", "error")
    writer = (outcomes.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_outages(spark: SparkSession, sink: str) -> DataFrame:
    """The outages among all requests noted so far; late requests may still split or extend them."""
    return outages(spark.read.schema("deployment string, ts timestamp, request_id bigint, error string").parquet(sink))


def payload_log(requests: DataFrame, served: DataFrame, sink: str, checkpoint: str,
                available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Log each request (as received) and its JSON response, one folder per micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = serving.score_requests(batch, served)
        both = scored.select(
            "request_id", "ts",
            F.array(
                F.struct(F.lit("request").alias("direction"), F.col("payload").alias("payload")),
                F.struct(F.lit("response").alias("direction"),
                         serving.response_json(scored).alias("payload"))).alias("e"))
        out = both.select("request_id", "ts", F.explode("e").alias("e")).select(
            "request_id", "ts", "e.direction", "e.payload")
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_payload_log(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("request_id", "ts", "direction", "payload")


def request_rate_windows(requests: DataFrame, sink: str, checkpoint: str, late: str = "6 hours",
                         width: str = "1 minute", available_now: bool = False,
                         interval: str | None = None) -> StreamingQuery:
    """Requests per deployment and arrival minute, counting rows up to ``late`` behind.

    Each micro-batch writes the windows it changed, with their full counts so far, to
    its own folder (replaced if the batch reruns); ``read_rate_windows`` keeps each
    window's count from the latest batch.
    """
    counts = (requests.withWatermark("ts", late)
              .groupBy("deployment", F.window("ts", width).alias("w"))
              .agg(F.count(F.lit(1)).alias("requests")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select("deployment", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), F.col("requests").cast("bigint"))
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_rate_windows(spark: SparkSession, sink: str) -> DataFrame:
    """Each (deployment, window) with the count written by the latest micro-batch."""
    rows = spark.read.parquet(sink)
    latest = F.max_by(F.struct("window_end", "requests"), F.col("batch_id"))
    return (rows.groupBy("deployment", "window_start").agg(latest.alias("v"))
            .select("deployment", "window_start", "v.window_end", "v.requests"))
