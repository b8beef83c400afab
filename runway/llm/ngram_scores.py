"""Language-model scores of documents: Stupid Backoff over the counts of all words and bigrams of the corpus.

Documents are grouped by a hash of their id. Each group asks for the counts of its distinct
words and bigrams: it sends their sorted hashes, with its own counts, cut into ranges. All
requests for one range meet in one task, which adds them up and answers each in its own
order, so an answer needs no hashes to be matched with the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.textbytes import RollingHash, is_blank, spans, text_slices, windows
from runway.sources.tables import read_table

BACKOFF = 0.4
GROUP_BYTES = 1 << 20  # text of one group of documents, on average
RANGE_WORDS = 1 << 23  # words of the corpus for each range of hashes
LEAST_RANGES = 256


def hashed_words(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word."""
    words, texts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for first, _, data, offsets in text_slices(column):
        starts, ends, text = spans(~is_blank(data), offsets)
        words.append(RollingHash(data).of(starts, ends))
        texts.append(text + first)
    return np.concatenate(words), np.concatenate(texts)


def packed(values: np.ndarray) -> bytes:
    """Values of 64 bits as bytes, the highest bytes of all values first, so that small values compress well."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64)


def corpus_size(documents: DataFrame) -> tuple[int, int]:
    """Bytes and words of all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = words = 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                size += len(data)
                words += len(spans(~is_blank(data), offsets)[0])
        yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([words])], ["size", "words"])

    row = documents.select("text").mapInArrow(run, "size bigint, words bigint").agg(F.sum("size"), F.sum("words")).first()
    return row[0] or 0, row[1] or 0


def counts_of_groups(grouped: DataFrame, ranges: int) -> DataFrame:
    """How often the distinct words and bigrams of each group occur in all texts: group, range, counts (in order of their hashes)."""
    width = (1 << 64) // ranges + 1

    def ask(table: pa.Table) -> pa.Table:
        words, text = hashed_words(table["text"])
        grams, own = np.unique(np.concatenate([words, windows(words, text, 2)[0]]), return_counts=True)
        place = (grams // np.uint64(width)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else place
        ends = np.append(first[1:], len(place))
        return pa.table({
            "group": pa.array(np.full(len(first), table["group"][0].as_py())), "range": pa.array(place[first]),
            "grams": pa.array([packed(np.diff(grams[a:b], prepend=np.uint64(0))) for a, b in zip(first, ends)], pa.binary()),
            "counts": pa.array([packed(own[a:b]) for a, b in zip(first, ends)], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpacked(x.as_py()), dtype=np.uint64) for x in table["grams"]]
        _, at = np.unique(np.concatenate(asked), return_inverse=True)
        own = np.concatenate([unpacked(x.as_py()) for x in table["counts"]]).astype(np.int64)
        total = np.zeros(int(at.max()) + 1, np.int64)
        np.add.at(total, at, own)
        ends = np.cumsum([len(x) for x in asked])
        return pa.table({"group": table["group"], "range": table["range"],
                         "counts": pa.array([packed(total[at[b - len(x):b]]) for x, b in zip(asked, ends)], pa.binary())})

    asked = grouped.groupBy("group").applyInArrow(ask, "group bigint, range bigint, grams binary, counts binary")
    return asked.groupBy("range").applyInArrow(answer, "group bigint, range bigint, counts binary")


def scores(documents: DataFrame) -> DataFrame:
    """Natural log of the Stupid Backoff score of every document: doc_id, n_words, log_score and mean_log_score.

    A word scores the share of the previous word's occurrences that it follows, counted in all
    other documents; if they never have the pair, 0.4 times its share of all words. The first
    word of a text scores its share of all words. Every word and every pair is counted, however
    rare. Texts without words score 0, with a null mean. Rows that repeat an id are scored as
    one document. Other columns are not read.
    """
    size, total = corpus_size(documents)
    groups = size // GROUP_BYTES + 1
    grouped = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"), "doc_id", "text")

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids = table["doc_id"].combine_chunks().dictionary_encode("encode")
        names, row_doc = ids.dictionary, ids.indices.to_numpy()
        words, text = hashed_words(table["text"])
        pairs, at = windows(words, text, 2)
        grams, number = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        seen = np.concatenate([np.empty(0, np.uint64), *(unpacked(x.as_py()) for x in answers.sort_by("range")["counts"])]).astype(np.int64)
        if len(seen) != len(grams):
            raise ValueError("the documents changed while they were counted")
        single = seen[number[:len(words)]]  # of each word
        doc = row_doc[text]
        _, place, which, times = np.unique(doc[at] * len(grams) + number[len(words):], return_index=True, return_inverse=True, return_counts=True)
        elsewhere = (seen[number[len(words):]][place] - times)[which]
        share = single / max(total, 1)
        each = np.log(share)
        each[at + 1] = np.log(np.where(elsewhere > 0, elsewhere / single[at], BACKOFF * share[at + 1]))
        n_words = np.bincount(doc, minlength=len(names))
        log_score = np.bincount(doc, each, len(names))
        mean = pa.array(log_score / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table({"doc_id": names, "n_words": pa.array(n_words), "log_score": pa.array(log_score), "mean_log_score": mean})

    answers = counts_of_groups(grouped, max(LEAST_RANGES, total // RANGE_WORDS))
    return grouped.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        score, "doc_id bigint, n_words bigint, log_score double, mean_log_score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, with counts from all of them."""
    return scores(read_table(spark, tables_dir, "documents"))
