"""Passages that documents share: every byte that a long enough earlier string covers.

Texts are cut into segments at minimizers: of the hashes of all 32-byte strings inside a
100-byte string, the smallest is its key, and neighbouring strings of one key make one
segment. Equal strings have equal keys, so they meet in the task that holds the key.
Segments that are equal as a whole are settled there by their hashes. Of segments that
only share a key, the text is fetched, and their maximal repeats are taken from a suffix
array. Keys with more text than one array takes (the edges of a passage that very many
documents share) are divided: each of their strings is compared by its own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.columns import unused
from runway.llm.suffix_array import maximal_repeats
from runway.llm.textbytes import SLICE_BYTES, RollingHash, mix, sliding_minimum, text_slices
from runway.operators.joins import sized_broadcast
from runway.session import materialize
from runway.sources.tables import read_table

REPEAT_BYTES = 100
SEED_BYTES = 32
ARRAY_BYTES = 2 << 20  # text of one suffix array; keys with more are compared string by string
CUT_TOGETHER = 500  # texts held as Python strings at once
TOGETHER_BYTES = 1 << 19  # smaller keys share an array up to this size


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The segments of all texts: key, content hash, text number, start in the text and number of strings."""
    strings = len(data) - length + 1
    if strings < 1:
        return {}
    hashes = RollingHash(data)
    at = np.arange(len(data) - SEED_BYTES + 1)
    seeds = hashes.of(at, at + SEED_BYTES)
    low = np.uint64(0xFFFFFFFF)
    least = (sliding_minimum(seeds & ~low | at.astype(np.uint64), length - SEED_BYTES + 1) & low).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = np.flatnonzero(owner[:strings] == owner[length - 1:])
    if not len(place):
        return {}
    least = least[place]
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (place[1:] != place[:-1] + 1)]))
    start, end = place[first], place[np.append(first[1:], len(place)) - 1] + length
    text = owner[start]
    return {"key": seeds[least[first]], "content": hashes.of(start, end), "text": text, "start": start - offsets[text], "size": end - start}


def first_of(groups: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """True for the earliest row of each group: smallest doc_id, then smallest start."""
    order = np.lexsort((start, doc_id, groups))
    chosen = np.zeros(len(groups), bool)
    ordered = groups[order]
    chosen[order[:1]] = True
    chosen[order[1:][ordered[1:] != ordered[:-1]]] = True
    return chosen


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables that hold all rows of each of their values of ``column``, by which the batches are sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch.column(column)[len(batch) - 1]
        if held and held[-1].column(column)[0] == last and held[-1].column(column)[len(held[-1]) - 1] == last:
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch])
        rest = pc.index(table[column], last).as_py()
        if rest:
            yield table.slice(0, rest)
        held = table.slice(rest).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def marked_segments(documents: DataFrame, length: int) -> DataFrame:
    """Segments that repeat: doc_id, start, size and key; the key is null where the whole segment was seen earlier."""
    columns = ["route", "key", "content", "doc_id", "start", "size", "seen"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_slices(batch.column(1)):
                found = segments(data, offsets, length)
                if not found:
                    continue
                doc_id = ids[first:end][found["text"]]
                # Later copies inside this slice are settled here and spread by their place, so
                # that a passage in very many documents sends its key's task a row per slice.
                seen = ~first_of(mix(found["key"]) + found["content"], doc_id, found["start"])
                route = np.where(seen, mix(doc_id.astype(np.uint64) + found["content"]), found["key"]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                    route, found["key"].view(np.int64), found["content"].view(np.int64), doc_id, found["start"], found["size"], seen)], columns)

    def marked(later: np.ndarray, mixed: np.ndarray) -> pa.RecordBatch:
        doc_id, start, size, key = np.concatenate([later, mixed], axis=1)[:4]
        keys = pa.array(key, mask=np.arange(len(key)) < later.shape[1])
        return pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(start), pa.array(size), keys], ["doc_id", "start", "size", "key"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in order of key, content and place, so the first row of each content is its
        # earliest. The last such row waits for the next one, which may have the same key.
        held, paired = np.empty((5, 0), np.int64), False
        for batch in batches:
            key, content, doc_id, start, size, seen = (batch.column(c).to_numpy(zero_copy_only=False) for c in columns[1:])
            rows = np.stack([doc_id, start, size, key, content])
            rest = np.concatenate([held, rows[:, ~seen]], axis=1)
            new = np.ones(rest.shape[1], bool)
            new[1:] = (rest[3:, 1:] != rest[3:, :-1]).any(axis=0)
            only = rest[:, new]
            same = only[3, 1:] == only[3, :-1]
            before = np.concatenate([[paired], same])[:only.shape[1]]
            yield marked(np.concatenate([rows[:, seen], rest[:, ~new]], axis=1), only[:, :-1][:, before[:-1] | same])
            if len(before):
                held, paired = only[:, -1:], bool(before[-1])
        if paired:
            yield marked(held[:, :0], held)

    rows = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        scan, "route bigint, key bigint, content bigint, doc_id bigint, start bigint, size bigint, seen boolean")
    return rows.repartition("route").sortWithinPartitions("route", "content", "doc_id", "start").mapInArrow(settle, "doc_id bigint, start bigint, size bigint, key bigint")


def joined_spans(doc_id: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same bytes as spans that don't overlap."""
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    # Documents are laid out one after another, so that one running maximum serves all.
    number = np.cumsum(np.concatenate([[0], doc_id[1:] != doc_id[:-1]]))
    shift = number * int((start + size[order]).max() + 1)
    reach = np.maximum.accumulate(start + size[order] + shift)
    first = np.flatnonzero(np.concatenate([[True], (start + shift)[1:] > reach[:-1]]))
    end = reach[np.append(first[1:], len(start)) - 1] - shift[first]
    return doc_id[first], start[first], end - start[first]


def with_pieces(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts that have wanted segments (doc_id, start, size, key), with the list of these: doc_id, text, pieces."""
    pieces = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "size")).alias("pieces"))
    texts = documents.select("doc_id", "text").where("text is not null").join(sized_broadcast(wanted.select("doc_id").distinct()), "doc_id", "left_semi")
    return texts.join(pieces, "doc_id")


def crowded_keys(wanted: DataFrame) -> DataFrame:
    """Keys whose segments have more text than one suffix array takes."""
    return wanted.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > ARRAY_BYTES).select("key")


def repeats_by_strings(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The same as ``repeats_by_arrays``, from the hash of each string, so that no key has to fit into one task."""
    def hashed(doc_id: list[int], start: list[int], content: list[bytes]) -> pa.RecordBatch:
        sizes = np.array([len(c) for c in content], np.int64)
        strings = np.maximum(sizes - length + 1, 0)
        piece = np.repeat(np.arange(len(content)), strings)
        offset = np.arange(len(piece)) - (np.cumsum(strings) - strings)[piece]
        at = (np.cumsum(sizes) - sizes)[piece] + offset
        hashes = RollingHash(np.frombuffer(b"".join(content), np.uint8)).of(at, at + length)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (
            hashes.view(np.int64), np.array(doc_id, np.int64)[piece], np.array(start, np.int64)[piece] + offset)], ["string", "doc_id", "start"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_id, start, content, size = [], [], [], 0
        for batch in batches:
            for own, text, pieces in zip(*(batch.column(c) for c in ("doc_id", "text", "pieces"))):
                text = text.as_py().encode()
                for p in pieces.as_py():
                    doc_id.append(own.as_py())
                    start.append(p["start"])
                    content.append(text[p["start"]:p["start"] + p["size"]])
                    size += p["size"]
                if size > SLICE_BYTES:
                    yield hashed(doc_id, start, content)
                    doc_id, start, content, size = [], [], [], 0
        if content:
            yield hashed(doc_id, start, content)

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                doc_id, start = (batch.column(c).to_numpy() for c in ("doc_id", "start"))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in joined_spans(doc_id, start, np.full(len(start), length))], ["doc_id", "start", "size"])

    strings = materialize(with_pieces(documents, wanted).mapInArrow(cut, "string bigint, doc_id bigint, start bigint"), "strings")
    first = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").select("string", "first")
    later = strings.join(sized_broadcast(materialize(first, "first-strings")), "string").where(F.struct("doc_id", "start") > F.col("first"))
    return later.select("doc_id", "start").mapInArrow(join_up, "doc_id bigint, start bigint, size bigint")


def repeats_of_keys(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Spans (doc_id, start, size) that repeat an earlier string, of the wanted segments (doc_id, start, size, key)."""
    crowded = materialize(crowded_keys(wanted), "crowded-keys")
    if crowded.isEmpty():
        return repeats_by_arrays(documents, wanted, length)
    crowded = sized_broadcast(crowded)
    return repeats_by_arrays(documents, wanted.join(crowded, "key", "left_anti"), length).union(
        repeats_by_strings(documents, wanted.join(crowded, "key", "left_semi"), length))


def repeats_by_arrays(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Spans that repeat an earlier string, from suffix arrays that each hold all segments of their keys."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                text = batch.column("text")[i].as_py().encode()
                pieces = batch.column("pieces")[i].as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([p["key"] for p in pieces], pa.int64()), pa.array([batch.column("doc_id")[i].as_py()] * len(pieces), pa.int64()),
                    pa.array([p["start"] for p in pieces], pa.int64()), pa.array([text[p["start"]:p["start"] + p["size"]] for p in pieces], pa.binary())],
                    ["key", "doc_id", "start", "content"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            key, doc_id, start = (table[c].to_numpy() for c in ("key", "doc_id", "start"))
            content = table["content"].to_pylist()
            ends = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key))
            sizes = np.cumsum([len(c) for c in content])
            first = 0
            while first < len(key):
                full = np.searchsorted(sizes, (sizes[first - 1] if first else 0) + min(TOGETHER_BYTES, ARRAY_BYTES))
                end = ends[min(np.searchsorted(ends, max(full, first + 1)), len(ends) - 1)]
                out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
                for size, string, offset in maximal_repeats(content[first:end], length):
                    where, at = doc_id[first:end][string], start[first:end][string] + offset
                    earliest = np.lexsort((at, where))[0]
                    later = np.arange(len(at)) != earliest
                    out.append((where[later], at[later], np.full(len(at) - 1, size)))
                if out:
                    spans = joined_spans(*(np.concatenate(c) for c in zip(*out)))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in spans], ["doc_id", "start", "size"])
                first = end

    cuts = with_pieces(documents, wanted).mapInArrow(cut, "key bigint, doc_id bigint, start bigint, content binary")
    return cuts.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "doc_id bigint, start bigint, size bigint")


def covered_spans(documents: DataFrame, length: int) -> DataFrame:
    """For each document with repeats, the list of (start, size) spans that an earlier string covers; they may overlap."""
    marked = materialize(marked_segments(documents, length), "segments")
    known = marked.where("key is null").drop("key")
    spans = known.union(materialize(repeats_of_keys(documents, marked.where("key is not null"), length), "repeats"))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


def kept_parts(text: bytes, spans: list[dict] | None) -> tuple[list[bytes], int]:
    """What is left of a text outside the spans, and the number of maximal removed runs."""
    kept, runs, at, last = [], 0, 0, -1
    for span in sorted(spans or [], key=lambda s: s["start"]):
        start, end = span["start"], min(span["start"] + span["size"], len(text))
        if start > at or last < 0:
            kept.append(text[at:start])
            runs += 1
        at = last = max(at, end)
    kept.append(text[at:])
    return kept, runs


def with_spans(documents: DataFrame, length: int) -> DataFrame:
    """The documents with a last column of what earlier strings cover."""
    covered, owner = unused(documents, "covered"), unused(documents, "owner")
    spans = covered_spans(documents, length).select(F.col("doc_id").alias(owner), F.col("spans").alias(covered))
    return documents.join(spans, F.col("doc_id") == F.col(owner), "left").drop(owner)


def repeated_bytes(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Remove from every text each byte covered by a ``length``-byte string that starts earlier too.

    Earlier means in a document of smaller id, or before in the same text. Strings are
    judged on the input as it is. Returns a row per input row: doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs) and kept_sha256 (of the remaining bytes). Null counts as
    empty. Rows without an id are left whole, and nothing is compared with them; rows that
    repeat an id count as one document. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text = (text.as_py() or "").encode()
                kept, runs = kept_parts(text, spans.as_py())
                rest = b"".join(kept)
                rows.append((len(text), len(text) - len(rest), runs, hashlib.sha256(rest).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_spans(documents.select("doc_id", "text"), length).mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def without_repeats(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """The documents with repeated passages cut out of their texts, and n_chars (where there is one) counted anew.

    Characters that a cut would split go with it. Documents of which nothing but white
    space is left by the cuts are dropped; all others stay, whole where nothing repeats.
    """
    names = documents.columns
    schema = documents.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part.slice(at, CUT_TOGETHER) for part in batches for at in range(0, len(part), CUT_TOGETHER)):
            texts, stay = [], []
            for text, spans in zip(batch.column("text"), batch.column(batch.num_columns - 1)):
                whole = text.as_py()
                rest = whole
                if spans.is_valid and whole:
                    rest = "".join(part.decode("utf-8", "ignore") for part in kept_parts(whole.encode(), spans.as_py())[0])
                texts.append(rest)
                stay.append(rest is whole or bool(rest.strip()))
            columns = {name: batch.column(name) for name in names}
            columns["text"] = pa.array(texts, pa.string())
            if "n_chars" in columns:
                columns["n_chars"] = pc.coalesce(pc.utf8_length(columns["text"]).cast(columns["n_chars"].type), columns["n_chars"])
            yield pa.RecordBatch.from_pydict(columns).filter(pa.array(stay, pa.bool_()))

    return with_spans(documents, length).mapInArrow(run, schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What of each document repeats earlier text."""
    return repeated_bytes(read_table(spark, tables_dir, "documents"))
