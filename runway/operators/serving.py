"""Scoring requests: decode JSON matrices, score them with registered trees, answer in JSON.

A request row is handled on its own (retries included). A deployment is served by its
model name's highest integer version in the registry, with that version's stored
tree; a deployment without a stored tree answers ``no_model``.

Served models are a table with one row per deployment, joined to the requests. Each
request's matrix is scored inside one projection (``transform`` over its rows), so
answering needs no explode and no regrouping, and no shuffle while the models are small
enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from runway.functions import trees as T
from runway.functions.dates import utc_date
from runway.functions.payloads import with_parsed_payload
from runway.operators import registry
from runway.operators.joins import sized_broadcast
from runway.session import materialize, spread


def resolve_served_models(versions: DataFrame, nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per model name: ``deployment`` and ``_model``, its highest version with the stored tree (or none).

    The table is written once to the work folder, so a stream that joins it keeps its models.
    """
    latest = registry.latest_model_version(versions).select(F.col("name").alias("model_name"), "version")
    wanted = nodes.join(latest, list(T.MODEL), "left_semi")
    packed = T.packed_trees(T.scoring_nodes(wanted, classes))
    served = latest.join(packed, list(T.MODEL), "left").select(
        F.col("model_name").alias("deployment"), F.struct("version", "tree").alias("_model"))
    return sized_broadcast(materialize(served, "served-models"))


def resolve_rollouts(versions: DataFrame, nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per model name with two or more stored trees: ``deployment``, and its ``old`` and ``new`` version and tree.

    New is the highest registered version with a stored tree, old the next highest.
    """
    stored = (versions.select(F.col("name").alias("model_name"), "version").distinct()
              .join(nodes, list(T.MODEL), "left_semi"))
    newest = Window.partitionBy("model_name").orderBy(F.col("version").desc())
    pair = stored.withColumn("_age", F.row_number().over(newest)).where("_age <= 2")
    packed = T.packed_trees(T.scoring_nodes(nodes.join(pair, list(T.MODEL), "left_semi"), classes))
    aged = packed.join(pair, list(T.MODEL)).select(
        F.col("model_name").alias("deployment"), "_age", F.struct("version", "tree").alias("_model"))
    old, new = (aged.where(F.col("_age") == age).select("deployment", F.col("_model").alias(name))
                for age, name in ((2, "old"), (1, "new")))
    return sized_broadcast(materialize(old.join(new, "deployment"), "rollouts"))


def replay_versions(requests: DataFrame, rollouts: DataFrame, classes: DataFrame, width: int = 2) -> DataFrame:
    """How often each prediction of a deployment's old version became which one of its new version.

    ``rollouts`` comes from ``resolve_rollouts``. Both trees score a matrix row in one projection; rows
    are counted by class index before labels are attached, so only those counts are shuffled.
    """
    parsed = with_parsed_payload(spread(requests), "payload", width).join(rollouts, "deployment")
    both = F.transform("parsed.matrix", lambda x: F.struct(*[
        T.walk(F.col(side)["tree"], x)["prediction_index"].alias(f"{side}_index") for side in ("old", "new")]))
    counts = (parsed.select("deployment", F.col("old.version").alias("old_version"),
                            F.col("new.version").alias("new_version"), F.explode(both).alias("_both"))
              .groupBy("deployment", "old_version", "new_version", "_both.old_index", "_both.new_index")
              .agg(F.count(F.lit(1)).alias("rows")))
    known = classes.dropDuplicates([*T.MODEL, "class_index"])
    for side in ("old", "new"):
        labels = known.select(F.col("model_name").alias("deployment"), F.col("version").alias(f"{side}_version"),
                              F.col("class_index").alias(f"{side}_index"), F.col("label").alias(f"{side}_label"))
        counts = counts.join(labels, ["deployment", f"{side}_version", f"{side}_index"], "left")
    changes = (counts.groupBy("deployment", "old_version", "new_version", "old_label", "new_label")
               .agg(F.sum("rows").alias("rows")))
    return changes.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("deployment")))


def decode_requests(requests: DataFrame, width: int = 2) -> DataFrame:
    """One row per matrix row of each valid request, or one error row per invalid request."""
    parsed = with_parsed_payload(spread(requests), "payload", width)
    return (parsed.select("request_id", "ts", F.posexplode_outer("parsed.matrix").alias("row_index", "features"),
                          F.col("parsed.error").alias("error"))
            .select("request_id", "ts", F.col("row_index").cast("int"), "features", "error"))


def score_requests(requests: DataFrame, served: DataFrame, width: int = 2) -> DataFrame:
    """Requests with ``version``, ``error`` and ``results`` (the leaf that each matrix row reaches).

    ``served`` comes from ``resolve_served_models``.
    """
    parsed = with_parsed_payload(spread(requests), "payload", width).join(served, "deployment", "left")
    tree = F.col("_model.tree")
    error = F.coalesce(F.col("parsed.error"), F.when(tree.isNull(), F.lit("no_model")))
    results = F.transform("parsed.matrix", lambda x: T.walk(tree, x))
    return parsed.select(
        *requests.columns, F.col("_model.version").alias("version"), error.alias("error"),
        F.when(error.isNull(), results).alias("results"), tree["n_classes"].alias("n_classes"))


def response_json(scored: DataFrame) -> Column:
    """The JSON answer of a scored request (see ``score_requests``)."""
    names = F.transform(F.sequence(F.lit(0), F.col("n_classes") - 1),
                        lambda i: F.concat(F.lit("t:"), i.cast("string")))
    ok = F.to_json(F.struct(
        F.struct(names.alias("names"),
                 F.transform("results", lambda r: r["probability"]).alias("ndarray")).alias("data"),
        F.struct(F.create_map(F.col("deployment"), F.concat_ws(":", F.col("deployment"),
                                                               F.col("version").cast("string")))
                 .alias("requestPath")).alias("meta")))
    bad = F.to_json(F.struct(F.col("error").alias("error")))
    return F.when(F.col("error").isNull(), ok).otherwise(bad)


def encode_responses(scored: DataFrame) -> DataFrame:
    """One row per request: request_id, ts, response."""
    return scored.select("request_id", "ts", response_json(scored).alias("response"))


def scored_rows(scored: DataFrame) -> DataFrame:
    """One row per matrix row of a valid request, or one error row per invalid request."""
    return (scored.select("request_id", "ts", "deployment", "version",
                          F.posexplode_outer("results").alias("row_index", "r"), "error")
            .select("request_id", "ts", "deployment", "version", F.col("row_index").cast("int"),
                    F.col("r.probability").alias("probability"),
                    F.col("r.prediction_index").alias("prediction_index"), "error"))


def request_status(requests: DataFrame, width: int = 2) -> DataFrame:
    """Requests with ``status`` ('ok' or the payload error) and ``matrix_rows``."""
    parsed = with_parsed_payload(requests, "payload", width)
    return parsed.select("*", F.coalesce(F.col("parsed.error"), F.lit("ok")).alias("status"),
                         F.coalesce(F.col("parsed.n_rows"), F.lit(0)).alias("matrix_rows"))


def request_validation_report(requests: DataFrame, width: int = 2) -> DataFrame:
    """Per deployment and status: requests and their total matrix rows."""
    return (request_status(requests, width).groupBy("deployment", "status")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("matrix_rows").alias("matrix_rows"))
            .select("deployment", "status", F.col("requests").cast("bigint"),
                    F.col("matrix_rows").cast("bigint")))


def request_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request_id and ts: deployment, payload and ``copies``, the rows that repeat it."""
    return requests.groupBy("request_id", "ts").agg(
        F.min(F.struct("deployment", "payload")).alias("body"), F.count(F.lit(1)).alias("copies"))


def merge_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per request_id: first and last delivery, the first delivery's body, deliveries.

    A delivery that several batches brought counts once, with its copies.
    """
    known = deliveries.groupBy("request_id", "ts").agg(F.min("body").alias("body"), F.max("copies").alias("copies"))
    return (known.groupBy("request_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.min_by("body", "ts").alias("first"),
        F.sum("copies").alias("deliveries"))
        .select("request_id", "first_ts", "last_ts", "first.deployment", "first.payload", "deliveries"))


def request_feature_profile(requests: DataFrame, width: int = 2) -> DataFrame:
    """Per deployment and UTC day: matrix rows and mean, least and greatest x1 and x2."""
    parsed = with_parsed_payload(requests, "payload", width)
    rows = parsed.select("deployment", utc_date("ts").alias("day"),
                         F.explode("parsed.matrix").alias("x"))
    return rows.groupBy("deployment", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(F.col("x")[0]).alias("mean_x1"), F.min(F.col("x")[0]).alias("min_x1"),
        F.max(F.col("x")[0]).alias("max_x1"),
        F.avg(F.col("x")[1]).alias("mean_x2"), F.min(F.col("x")[1]).alias("min_x2"),
        F.max(F.col("x")[1]).alias("max_x2"))


def distinct_requests_approx(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per deployment and UTC day: exact rows and a HyperLogLog++ estimate of distinct ids.

    The sketch is merged map-side, so the estimate costs a few kilobytes per group
    however many retries a deployment receives.
    """
    return requests.groupBy("deployment", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.approx_count_distinct("request_id", rsd).cast("bigint").alias("distinct_ids"))


def prediction_distribution_daily(scored: DataFrame) -> DataFrame:
    """Per deployment, UTC day and predicted class: matrix rows and their share of the day."""
    rows = (scored.where(F.col("error").isNull())
            .select("deployment", utc_date("ts").alias("day"), F.explode("results").alias("r"))
            .select("deployment", "day", F.col("r.prediction_index").alias("prediction_index")))
    counts = rows.groupBy("deployment", "day", "prediction_index").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    day = Window.partitionBy("deployment", "day")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(day))
