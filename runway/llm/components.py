"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: (node, component); the smallest ones have no row.

    ``links`` has two columns of node numbers. In each round every node hangs its larger
    and then its smaller neighbours on the smallest one it knows, until all trees are stars.
    Rounds grow with the logarithm of the longest chain; each is written to the work folder.
    """
    a, b = links.columns
    edges = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links")
    while True:
        inner = edges.select("v").distinct().join(edges.select("u"), F.col("v") == F.col("u"), "left_semi").limit(1).count()
        if not inner and not edges.groupBy("u").count().where("count > 1").limit(1).count():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = materialize(small.select("e.u", "e.v").where("u > v").distinct(), "links")
