"""Packing tokenised documents into training windows of nearly equal fill."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from runway.llm.byte_bpe import WORDS, bpe_of, tokenizer_definition
from runway.llm.textbytes import text_slices
from runway.sources.tables import read_table

WINDOW = 1024
LONGEST_PIECE = 128  # what is left of a document after its full windows is cut to at most this
BLOCK_WINDOWS = 512  # windows that are balanced together
END_OF_DOCUMENT = 0


def difference(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Karmarkar-Karp differencing into ``windows`` parts: the part of each piece, and the parts' sums.

    Pieces in order of size are first dealt into partial partitions of one piece a part.
    Then the two partitions of largest spread are merged, fullest part with emptiest,
    until one is left.
    """
    order = np.argsort(-sizes, kind="stable")
    partial = []
    for number, first in enumerate(range(0, len(order), windows)):
        dealt = order[first:first + windows]
        sums = np.zeros(windows, np.int64)
        sums[:len(dealt)] = sizes[dealt]
        partial.append((int(sums.min() - sums[0]), number, sums, [(dealt, np.arange(len(dealt)))]))
    heapq.heapify(partial)
    while len(partial) > 1:
        _, number, sums, pieces = heapq.heappop(partial)
        _, _, other, more = heapq.heappop(partial)
        place = np.empty(windows, np.int64)  # of the other's parts: its emptiest to the fullest
        place[np.argsort(other, kind="stable")] = np.argsort(-sums, kind="stable")
        total = sums.copy()
        total[place] += other
        merged = pieces + [(piece, place[part]) for piece, part in more]
        heapq.heappush(partial, (int(total.min() - total.max()), number, total, merged))
    _, _, sums, pieces = partial[0]
    part_of = np.empty(len(sizes), np.int64)
    for piece, part in pieces:
        part_of[piece] = part
    return part_of, sums


def balanced_windows(sizes: np.ndarray, capacity: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset of each piece. The number of windows rises until none exceeds the capacity."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window, sums = difference(sizes, windows)
        if sums.max() <= capacity:
            break
        windows += 1
    order = np.argsort(window, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.searchsorted(window[order], window[order])
    offset = np.empty(len(sizes), np.int64)
    offset[order] = before - before[first]
    return window, offset


@lru_cache(1)
def token_encoding(definition: str) -> tiktoken.Encoding:
    bpe = bpe_of(definition)
    special = set(bpe.special.values())
    ranks = {token: i for i, token in enumerate(bpe.token_bytes) if i not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=bpe.special)


def cut(tokens: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full windows first, then near-equal short ones."""
    pieces = [(start, WINDOW) for start in range(0, tokens - WINDOW + 1, WINDOW)]
    start, rest = tokens - tokens % WINDOW, tokens % WINDOW
    parts = -(-rest // LONGEST_PIECE)
    for i in range(parts):
        length = rest // parts + (i < rest % parts)
        pieces.append((start, length))
        start += length
    return pieces


def packed(documents: DataFrame, definition: str) -> DataFrame:
    """Pack the tokens of all documents into windows of at most 1,024.

    Every document is followed by id 0. Its full windows stand alone; the rest is cut
    into pieces of at most 128 tokens, which are balanced over windows in blocks, inside
    the task that reads them: no shuffle, and a task holds one block. Returns a row per
    piece: doc_id, start, length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    numbers), doc_tokens, sequence_id and offset. Null and empty texts give one piece, the
    closing id. Repeated rows are packed once each. Other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)  # a vocabulary: fixed size
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = token_encoding(shared.value)
        sequence = TaskContext.get().partitionId() << 40
        full, rest, waiting = [], [], 0

        def block() -> pa.RecordBatch:
            nonlocal sequence, full, rest, waiting
            alone = len(full)
            rows = full + rest
            window = np.arange(alone)
            offset = np.zeros(alone, np.int64)
            if rest:
                balanced, inside = balanced_windows(np.array([r[2] for r in rest], np.int64))
                window = np.concatenate([window, alone + np.unique(balanced, return_inverse=True)[1]])
                offset = np.concatenate([offset, inside])
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            columns += [pa.array(sequence + window), pa.array(offset)]
            sequence += int(window.max()) + 1
            full, rest, waiting = [], [], 0
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, end, _, _ in text_slices(batch.column(1)):
                for row, text in enumerate(batch.column(1).slice(first, end - first).to_pylist(), first):
                    ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                    for start, length in cut(len(ids)):
                        piece = (doc_ids[row], start, length, zlib.crc32(ids[start:start + length]), len(ids))
                        (full if length == WINDOW else rest).append(piece)
                        waiting += length if length < WINDOW else 0
                    if waiting >= BLOCK_WINDOWS * WINDOW or len(full) >= 10_000:
                        yield block()
        if full or rest:
            yield block()

    return documents.select("doc_id", "text").mapInArrow(run, ", ".join(f"{name} bigint" for name in names))


def training_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training windows."""
    return packed(read_table(spark, tables_dir, "documents"), tokenizer_definition())
