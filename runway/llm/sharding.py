"""Distribution of documents over shards that are balanced in bytes, tokens and rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.llm.byte_bpe import tokenizer_definition
from runway.llm.packing import token_encoding
from runway.session import materialize
from runway.sources.tables import read_table

SHARDS = 24
PACKED_TOGETHER = 4_000  # groups that one task places
NUMBERED_TOGETHER = 50_000
MEASURES = ["size", "tokens", "rows"]


def place(vectors: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each vector: the largest first, each where its product with what is still free is highest."""
    capacity = np.maximum(vectors.sum(0) / shards, 1e-9)
    vectors = vectors / capacity
    free = np.ones((shards, vectors.shape[1]))
    chosen = np.empty(len(vectors), np.int64)
    for i in np.argsort(-vectors.max(1), kind="stable"):
        chosen[i] = shard = int(np.argmax(free @ vectors[i]))
        free[shard] -= vectors[i]
    return chosen


def assign(groups: DataFrame, shards: int) -> DataFrame:
    """Shard of each row of (item, size, tokens, rows).

    Buckets of some thousand items are packed by themselves; their bins, over all buckets,
    are the items of the next level, until one bucket is left. So no task holds all items.
    """
    level, levels = groups, []
    while True:
        items = level.count()
        buckets = max(1, -(-items // PACKED_TOGETHER))

        def pack(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("item", kind="stable")
            rows["bin"] = rows["bucket"].astype("int64") * shards + place(rows[MEASURES].to_numpy(float), shards)
            return rows[["item", "bin", *MEASURES]]

        placed = materialize(
            level.withColumn("bucket", F.pmod(F.xxhash64("item"), F.lit(buckets))).groupBy("bucket").applyInPandas(
                pack, f"item {level.schema['item'].dataType.simpleString()}, bin bigint, size bigint, tokens bigint, rows bigint"), "bins")
        levels.append(placed.select("item", "bin"))
        if buckets == 1:
            break
        level = placed.groupBy(F.col("bin").alias("item")).agg(*(F.sum(c).alias(c) for c in MEASURES))
    shard_of = levels.pop()
    while levels:
        shard_of = levels.pop().withColumnRenamed("bin", "next").join(
            shard_of.withColumnRenamed("item", "next"), "next").select("item", "bin")
    return shard_of.select("item", F.col("bin").cast("int").alias("shard"))


def numbered(rows: DataFrame) -> DataFrame:
    """Adds ``slot``: 0, 1, 2 ... in each shard, counted in chunks so that no task sorts a whole shard."""
    chunks = max(1, -(-rows.count() // (SHARDS * NUMBERED_TOGETHER)))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks)))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id"))
    return rows.withColumn("inside", inside).join(starts, ["shard", "chunk"]).withColumn("slot", F.col("start") + F.col("inside") - 1)


def measured(documents: DataFrame, definition: str) -> DataFrame:
    """(doc_id, size, text_crc32, digest, tokens) of each document; null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)  # a vocabulary: fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = token_encoding(shared.value)
        for batch in batches:
            tokens = [len(encoding.encode_to_numpy(text, allowed_special="all")) for text in map(pa.StringScalar.as_py, batch.column(4))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(tokens, pa.int64())], ["doc_id", "size", "text_crc32", "digest", "tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")).mapInArrow(
            run, "doc_id bigint, size bigint, text_crc32 bigint, digest binary, tokens bigint")


def sharded(documents: DataFrame, definition: str, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes, tokens and rows.

    Documents with equal texts stay together; only a group that is larger than a whole shard
    is split, by document id, into parts that fit. A document's size is its text in UTF-8 plus 8 bytes; null
    counts as empty. Tokens are those of the tokenizer ``definition``. Returns a row per input row (repeated rows
    each get one; an empty table gives none): doc_id, size, text_crc32, law (``bytes``:
    what is balanced), shard, slot (its place there) and grown_shard (null: adding a shard
    moves documents freely). Other columns are not read.
    """
    rows = materialize(measured(documents, definition), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shard = total // shards + 1
    # Fewer groups than there are shards can be this large, so they may be broadcast.
    large = rows.groupBy("digest").agg(F.sum("size").alias("all")).where(F.col("all") > shard).select(
        "digest", (2 * F.ceil(F.col("all") / shard)).cast("bigint").alias("parts"))
    rows = rows.join(F.broadcast(large), "digest", "left").withColumn(
        "item", F.concat(F.col("digest"), F.when(F.col("parts").isNull(), F.lit(b"")).otherwise(
            F.encode(F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("string"), "UTF-8"))))
    items = rows.groupBy("item").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    placed = materialize(rows.join(assign(items, shards), "item").select("doc_id", "size", "text_crc32", "shard"), "shards")
    return numbered(placed).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                                   F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 24 shards."""
    return sharded(read_table(spark, tables_dir, "documents"), tokenizer_definition())
