"""Near-duplicate documents: MinHash signatures joined by a multi-index Hamming search.

A document's signature has 40 MinHash symbols of 16 bits, cut into 8 chunks of 5. Two
signatures that differ in fewer than 16 symbols have, by the pigeonhole principle, a
chunk with at most one difference; so each chunk is indexed five times, each time without
one of its symbols, and the two meet under one of these keys. Pairs that meet are first compared
by parity sketches, which reject no true link, then confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.columns import unused
from runway.llm.components import components
from runway.llm.textbytes import RollingHash, is_blank, mix, spans, text_slices, windows
from runway.operators.joins import sized_broadcast
from runway.session import materialize, spread
from runway.sources.tables import read_table

SHINGLE_WORDS = 4
SIMILARITY = 80  # per cent of the union that two sets must share
CHUNKS, CHUNK_SYMBOLS = 8, 5
_SEEDS = mix(np.arange(1, CHUNKS * CHUNK_SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
SKETCH_BITS = 1_024
ENTRY_ROWS = 200_000  # with sketches, about 200 bytes each, that are sent to every executor at most
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word shingles of every text, sorted within it, and their text numbers.

    A text with fewer words is one shingle; one without words has none. A-Z count as a-z.
    """
    data = _LOWER[data]
    starts, ends, text = spans(~is_blank(data), offsets)
    values = RollingHash(data).of(starts, ends)
    keys, at = windows(values, text, words)
    owner = text[at]
    few = np.bincount(text, minlength=len(offsets) - 1)
    for n in range(1, words):
        short, first = windows(values, text, n)
        chosen = few[text[first]] == n
        keys, owner = np.concatenate([keys, short[chosen]]), np.concatenate([owner, text[first][chosen]])
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], owner[new]


def index_keys(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The 40 index keys of each set (a run of ``sets`` from each start)."""
    symbols = np.stack([np.minimum.reduceat(sets * seed, starts) for seed in _SEEDS]) & np.uint64(0xFFFF)
    out = []
    for chunk in range(CHUNKS):
        part = symbols[chunk * CHUNK_SYMBOLS:(chunk + 1) * CHUNK_SYMBOLS]
        for left_out in range(CHUNK_SYMBOLS):
            key = np.zeros(len(starts), np.uint64)
            for i, symbol in enumerate(part):
                if i != left_out:
                    key = key << np.uint64(16) | symbol
            out.append(mix(key) + _SEEDS[len(out)])
    return np.stack(out, 1)


def sketches(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Parities of each set's numbers of shingles in 1,024 bins.

    Every shingle that only one of two sets has flips one bit, so the sketches never differ
    in more bits than the sets differ in shingles.
    """
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(sets))))
    bins = owner * SKETCH_BITS + (sets >> np.uint64(40)).astype(np.int64) % SKETCH_BITS
    odd = np.bincount(bins, minlength=len(starts) * SKETCH_BITS).reshape(len(starts), -1) & 1
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets), index keys and sketch of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1), rows=4_096):
                sets, owner = shingles(data, offsets, words)
                counts = np.bincount(owner, minlength=end - first)
                full = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[full]
                set_keys, keys, sketch = ([None] * (end - first) for _ in range(3))
                if len(full):
                    digest = np.stack([np.add.reduceat(sets, starts), np.add.reduceat(mix(sets), starts), counts[full].astype(np.uint64)], 1)
                    for i, d, k, b in zip(full.tolist(), digest, index_keys(sets, starts).view(np.int64), sketches(sets, starts)):
                        set_keys[i], keys[i], sketch[i] = d.tobytes(), k, b
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(counts, pa.int64()), pa.array(set_keys, pa.binary()), *(pa.array(c, pa.list_(pa.int64())) for c in (keys, sketch))],
                    ["doc_id", "n_shingles", "set_key", "keys", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, set_key binary, keys array<bigint>, sketch array<bigint>")


def shingle_sets(documents: DataFrame, words: int) -> DataFrame:
    """doc_id and the set of shingle hashes of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                sets, owner = shingles(data, offsets, words)
                ends = np.searchsorted(owner, np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.ListArray.from_arrays(pa.array(ends), pa.array(sets.view(np.int64)))],
                    ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, shingles array<bigint>")


def alike(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share at least ``percent`` of their union."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = materialize(shingle_sets(documents.join(wanted, "doc_id", "left_semi"), words).dropDuplicates(["doc_id"]), "shingles")
    sided = lambda side: sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set"))
    both = pairs.join(sided("b"), "b").join(sided("a"), "a")
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def may_be_alike(a: str, b: str, percent: int) -> Column:
    """False only where two entries cannot share ``percent`` of their union, by set size and sketch."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    differing = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differing <= (100 - percent) * (n + m))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """Groups of documents that are linked by shared word shingles.

    Two documents are linked when their sets of shingles share at least ``percent`` of
    their union. Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (it is that document). Null texts and
    texts without words have no shingles and no links. Rows without an id have no
    component and are kept. Other columns are not read.

    Equal sets are compared once. Under each key, all others are first compared with one
    document only; then just those pairs are left that no link connects yet. So
    thousands of copies of one text cost as many comparisons, not their square.
    """
    signed = materialize(signatures(documents, words), "signatures")
    classes = signed.where("doc_id is not null and n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    members = materialize(signed.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left"), "classes")
    copies = members.where("doc_id <> class_id").select("doc_id", "set_key").distinct()
    indexed = signed.where("doc_id is not null").join(sized_broadcast(copies), ["doc_id", "set_key"], "left_anti")
    keys = indexed.select("doc_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    crowded = materialize(keys.join(shared, "key"), "keys")
    # Sketches are wide, so they join each pair once, not each key.
    entries = signed.join(sized_broadcast(crowded.select("doc_id").distinct()), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    entries = materialize(entries.select("doc_id", F.struct(F.col("n_shingles").alias("n"), "sketch").alias("entry")), "sketches")
    entry_of = lambda rows, column, name: rows.join(entries.select(F.col("doc_id").alias(column), F.col("entry").alias(name)), column)
    # The original of many edited copies meets more of them than they meet each other, so the
    # document that meets most others leads.
    met = crowded.groupBy("doc_id").agg(F.sum("size").alias("met"))
    leaders = materialize(crowded.join(met, "doc_id").groupBy("key").agg(F.max_by("doc_id", F.struct("met", -F.col("doc_id"))).alias("leader")), "leaders")
    stars = crowded.join(leaders, "key").where("doc_id <> leader").select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
    stars = entry_of(entry_of(stars, "a", "x"), "b", "y").where(may_be_alike("x", "y", percent)).select("a", "b")
    first = alike(materialize(stars, "pairs"), documents, words, percent)
    known = components(first)

    component = F.coalesce("component", "doc_id")
    named = crowded.join(known, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", component.alias("c"))
    led = leaders.join(known, F.col("leader") == F.col("node"), "left").select("key", "leader", F.coalesce("component", "leader").alias("leader_c"))
    apart = materialize(named.join(led, "key").where("doc_id <> leader"), "apart")
    open_keys = apart.where("c <> leader_c").select("key").distinct()
    apart = materialize(entry_of(apart.join(open_keys, "key", "left_semi"), "doc_id", "entry"), "apart")
    left = apart.where("c <> leader_c").select("key", F.col("doc_id").alias("a"), F.col("entry").alias("x"), F.col("c").alias("a_c"))
    right = apart.select("key", F.col("doc_id").alias("b"), F.col("entry").alias("y"), F.col("c").alias("b_c"), F.expr("c <> leader_c").alias("both_ways"))
    once = ~F.col("both_ways") | (F.col("a") < F.col("b"))
    # Comparing costs more than reading here, so a small table is dealt over all cores.
    rest = spread(left).join(sized_broadcast(right, ENTRY_ROWS), "key").where(once & (F.col("a_c") != F.col("b_c")) & may_be_alike("x", "y", percent))
    rest = materialize(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    links = known.toDF("a", "b").union(alike(rest, documents, words, percent))
    found = components(links)

    own = F.coalesce("class_id", "doc_id")
    return members.withColumn("own", own).join(found, F.col("own") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "own").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component", "own")).alias("kept"))


def without_near_duplicates(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The documents without those that a near-duplicate of smaller id stands for."""
    name = unused(documents, "dropped")
    dropped = materialize(near_duplicates(documents, words, percent).where("not kept").select(F.col("doc_id").alias(name)).distinct(), "dropped")
    return documents.join(sized_broadcast(dropped), F.col("doc_id") == F.col(name), "left_anti")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
