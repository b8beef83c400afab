"""Repetition rules: how much of a text lies inside repeated word sequences and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from runway.llm.textbytes import RollingHash, is_blank, per_group, repeated, spans, text_slices, windows
from runway.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_WORDS = 20  # per cent of words in repeated five-word windows
# Greatest share of word characters inside repeated sequences of so many words, and inside
# lines that repeat an earlier one.
MAX_COVERAGE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_COVERAGE = 0.30

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = [*(f"dup_{n}gram_share" for n in MAX_COVERAGE), "dup_line_share"]


def covered(values: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """True for each word inside an ``n``-word window that its text holds at least twice."""
    keys, at = windows(values, group, n)
    change = np.zeros(len(values) + 1, np.int64)
    found = at[repeated(per_group(keys, group[at]))]
    change[found] += 1
    change[found + n] -= 1
    return np.cumsum(change[:-1]) > 0


def measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts and shares of every text in the buffer."""
    texts = len(offsets) - 1
    count = lambda group, weights=None: np.bincount(group, weights, texts).astype(np.int64)
    hashes = RollingHash(data)
    blank = is_blank(data)
    starts, ends, text = spans(~blank, offsets)
    values = hashes.of(starts, ends)
    characters = np.concatenate(([0], np.cumsum(((data & 0xC0) != 0x80) & ~blank)))  # before each byte
    length = characters[ends] - characters[starts]
    symbols = np.flatnonzero(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
    out = {"n_words": count(text), "word_chars": count(text, length),
           "n_symbols": count(np.searchsorted(offsets, symbols, "right") - 1)}

    line_start, line_end, line_text = spans(data != 10, offsets)
    line_length = characters[line_end] - characters[line_start]
    with_word = line_length > 0
    line_text, line_length = line_text[with_word], line_length[with_word]
    keys = per_group(hashes.of(line_start[with_word], line_end[with_word]), line_text)
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False  # the first of equal lines
    out["n_dup_lines"] = count(line_text[again])

    total = np.maximum(out["word_chars"], 1)
    for n in MAX_COVERAGE:
        inside = covered(values, text, n)
        if n == 5:
            out["n_repeat_words"] = count(text[inside])
        out[f"dup_{n}gram_share"] = count(text[inside], length[inside]) / total
    out["dup_line_share"] = count(line_text[again], line_length[again]) / total
    return out


def repetition(documents: DataFrame) -> DataFrame:
    """Repetition measures of every whole text and the verdict on it.

    Words are runs of anything but ASCII white space. base_failed: fewer than ten words,
    or over 20 % of them in five-word windows found twice or more. kept: not base_failed,
    and no share of characters inside repeated sequences or lines above its limit. Null
    and empty texts have no words and fail. Each row is judged by itself, repeated rows
    alike; other columns are not read. No shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                found = measures(data, offsets)
                words = found["n_words"]
                failed = (words < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_WORDS * words)
                kept = ~failed & (found["dup_line_share"] <= MAX_LINE_COVERAGE)
                for n, most in MAX_COVERAGE.items():
                    kept &= found[f"dup_{n}gram_share"] <= most
                columns = [batch.column(0).slice(first, end - first), *(pa.array(found[c]) for c in COUNTS + SHARES), pa.array(failed), pa.array(kept)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, *SHARES, "base_failed", "kept"])

    schema = ", ".join(["doc_id bigint", *(f"{c} bigint" for c in COUNTS), *(f"{c} double" for c in SHARES), "base_failed boolean", "kept boolean"])
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def repetition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition(read_table(spark, tables_dir, "documents"))
