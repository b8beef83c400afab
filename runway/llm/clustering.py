"""Centroid clustering of integer vectors in plain DataFrame expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.session import materialize
from runway.sources.tables import read_table

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1


def integer_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): each component x as floor(scale * x).

    Vectors that are null, have another length, or hold a null or non-finite component go.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce((F.size("embedding") == dimensions) & finite, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def literal(numbers: list[int]) -> Column:
    return F.expr("array(" + ", ".join(f"{n}L" for n in numbers) + ")")


def product(a: Column, b: Column) -> Column:
    """Scalar product of two arrays of integers."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("bigint"), lambda total, x: total + x)


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """Struct of ``excess`` and number of the nearest centroid; ties go to the smaller number.

    The excess is the squared Euclidean distance without the vector's own square, which is
    the same for all centroids: a multiplication per component and centroid is enough.
    """
    return F.array_min(F.array(*(
        F.struct((F.lit(sum(x * x for x in c)).cast("bigint") - 2 * product(vector, literal(c))).alias("excess"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centroids))))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> list[list[int]]:
    """The vectors with the smallest hashes of ``seed:vec_id``, in that order; fewer if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r.vector for r in vectors.orderBy(order, "vector").limit(clusters).collect()]


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid as the floored mean of the vectors nearest to it; one without vectors stays.

    Component sums are combined where the vectors are read: a task sends a row per cluster.
    """
    width = len(centroids[0])
    near = vectors.select(nearest(F.col("vector"), centroids)["cluster"].alias("cluster"), "vector")
    sums = near.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *(F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(width)))
    centroids = list(centroids)
    for row in sums.collect():
        centroids[row.cluster] = [row[f"s{i}"] // row.n for i in range(width)]
    return centroids


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Cluster the rows of (vec_id, embedding) around ``clusters`` centroids.

    Returns a row per usable vector (see ``integer_vectors``): vec_id, cluster, distance
    (squared, to its centroid), cluster_inertia and inertia (distances summed over the
    cluster and over all) and centroid_sha256 (of the centroid's numbers, joined by commas).
    Repeated rows count each time; a null id is an id like others; an empty table gives no rows. Other
    columns are not read. Components must be small enough for their squares' sum to fit 64 bits.
    Only centroids (``clusters`` rows) reach the driver.
    """
    rows = materialize(integer_vectors(vectors), "vectors")
    centroids = first_centroids(rows, clusters, seed) or [[0] * DIMENSIONS]
    for _ in range(rounds):
        centroids = moved(rows, centroids)
    own_square = product(F.col("vector"), F.col("vector"))
    near = rows.select("vec_id", own_square.alias("square"), nearest(F.col("vector"), centroids).alias("near"))
    placed = materialize(near.select("vec_id", "near.cluster", (F.col("square") + F.col("near.excess")).alias("distance")), "clusters")
    inertia = [0] * len(centroids)
    for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect():
        inertia[row.cluster] = row.inertia
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    own = F.col("cluster")
    return placed.select("vec_id", "cluster", "distance", literal(inertia)[own].alias("cluster_inertia"),
                         F.lit(sum(inertia)).cast("bigint").alias("inertia"), F.array(*map(F.lit, digests))[own].alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    return clustered(read_table(spark, tables_dir, "embeddings"))
