"""Exact duplicates among documents, found with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.columns import unused
from runway.operators.joins import sized_broadcast
from runway.session import materialize
from runway.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
SALTS = 32
STEP = "100000000000000000000"  # 10**20, over twice any document id


def squeezed(text: Column) -> Column:
    """The text without white space; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def copy_groups(documents: DataFrame) -> DataFrame:
    """One row per distinct text (white space aside): text_sha256, keep_id and group_size.

    Equal texts are first combined where they are read, then per digest and salt, then
    over the salts, so a text that a third of all rows share reaches each task as a few
    rows. Rows meet by their digest but are grouped by the full text at every stage.
    """
    number, step = F.col("doc_id").cast("decimal(38,0)"), F.lit(STEP).cast("decimal(38,0)")
    texts = documents.select(squeezed(F.col("text")).alias("content"), "doc_id",
                             F.when(F.col("doc_id").isNotNull(), F.char_length(F.coalesce("text", F.lit("")))).alias("characters"))
    texts = texts.withColumn("text_sha256", F.sha2("content", 256))
    # The longest original wins, then the smallest id: one number holds both, so that the
    # aggregation can stay a hash aggregation.
    rank = F.col("characters").cast("decimal(38,0)") * step - number
    salted = texts.groupBy("text_sha256", "content", (F.spark_partition_id() % SALTS).alias("salt")).agg(
        F.max(rank).alias("best"), F.max("characters").alias("longest"), F.count(F.lit(1)).alias("copies"))
    return salted.groupBy("text_sha256", "content").agg(
        (F.max("longest").cast("decimal(38,0)") * step - F.max("best")).cast("bigint").alias("keep_id"),
        F.sum("copies").alias("group_size")).drop("content")


def exact_copies(documents: DataFrame) -> DataFrame:
    """For every document, which of its exact copies stays.

    Texts are equal when they are identical without ASCII white space; null counts as
    empty. The longest original text stays, then the smallest doc_id. Returns one row per
    input row: doc_id, keep_id, group_size, kept and text_sha256 (of the text without white
    space). Rows that repeat the id that stays are all marked kept. A null id stays only
    where no copy has an id. Other columns are not read.
    """
    groups = copy_groups(documents).where("group_size > 1").withColumnRenamed("text_sha256", "digest")
    rows = documents.select("doc_id", F.sha2(squeezed(F.col("text")), 256).alias("text_sha256"))
    keep = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, F.col("text_sha256") == F.col("digest"), "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def without_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of rows that repeat id and text, one stays.

    Which ones go is found on ids and digests alone. Only where ids repeat are the texts
    themselves brought together once more.
    """
    digest, other_id, other_digest = (unused(documents, name) for name in ("digest", "other_id", "other_digest"))
    copies = materialize(exact_copies(documents).select(F.col("doc_id").alias(other_id), "kept", F.col("text_sha256").alias(other_digest)), "copies")
    same_id = F.col("doc_id").eqNullSafe(F.col(other_id))
    if copies.groupBy(other_id).count().where("count > 1").isEmpty():
        return documents.join(sized_broadcast(copies.where("not kept").select(other_id)), same_id, "left_anti")
    rows = documents.withColumn(digest, F.sha2(squeezed(F.col("text")), 256))
    kept = copies.where("kept").select(other_id, other_digest)
    return rows.join(kept, same_id & (F.col(digest) == F.col(other_digest)), "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)


def exact_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each document stays."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
