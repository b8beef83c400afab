"""Language identification with a string kernel over the n-grams that texts hold.

The kernel of two texts is the number of distinct byte n-grams (two to four long) that
both hold, divided by the geometric mean of the numbers that each holds. Texts are
compared with a few landmark texts only (Nyström), and one ridge regression per language
is fitted on those similarities.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.columns import unused
from runway.llm.samples import sample_of
from runway.llm.textbytes import text_slices
from runway.operators.joins import sized_broadcast
from runway.session import materialize
from runway.sources.tables import read_table

SPECTRUM = (2, 3, 4)
BITS = 14  # n-grams are hashed to 2**14 places
SAMPLE = 2_000  # labelled texts that the model is fitted on, about
LANDMARKS = 160
RIDGE = 1e-2
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, which hashed n-grams it holds (0 or 1)."""
    texts = len(offsets) - 1
    found = np.zeros(texts << BITS, bool)
    value = _LOWER[data]
    owner = np.repeat(np.arange(texts, dtype=np.int64) << BITS, np.diff(offsets))
    for n in SPECTRUM:
        end = len(data) - n + 1
        if end <= 0:
            continue
        gram = np.full(end, n, np.uint32)
        for k in range(n):
            gram = gram * np.uint32(0x01000193) ^ value[k:end + k]
        gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        inside = owner[:end] == owner[n - 1:]
        found[(owner[:end] + gram)[inside]] = True
    return found.reshape(texts, 1 << BITS)


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Normalised number of n-grams in common, for each row of ``left`` with each of ``right``."""
    left, right = left.astype(np.float32), right.astype(np.float32)
    sizes = np.sqrt(np.outer(np.maximum(left.sum(1), 1), np.maximum(right.sum(1), 1)))
    return left @ right.T / sizes


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # packed bits of the landmark texts
    weights: np.ndarray  # a column per language; the last row is the constant term

    def scores(self, found: np.ndarray) -> np.ndarray:
        near = kernel(found, np.unpackbits(self.landmarks, axis=1))
        return near @ self.weights[:-1] + self.weights[-1]


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit on about 2,000 rows of (doc_id, text, lang), chosen by a hash of the id.

    The driver gets their n-gram bits (2 kB a row), never their texts. Rows without text
    or language teach nothing.
    """
    sample = sample_of(labelled.where("text is not null and lang is not null"), "doc_id", SAMPLE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(0), rows=256):
                bits = np.packbits(presence(data, offsets), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([b.tobytes() for b in bits]), batch.column(1).slice(first, end - first)], ["bits", "lang"])

    rows = sample.select("text", "lang").mapInArrow(run, "bits binary, lang string").collect()
    rows.sort(key=lambda r: (hashlib.sha256(r.bits).digest(), r.lang))
    languages = sorted({r.lang for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((0, 1 << BITS >> 3), np.uint8), np.zeros((1, 0)))
    bits = np.stack([np.frombuffer(r.bits, np.uint8) for r in rows])
    target = np.where(np.array([r.lang for r in rows])[:, None] == np.array(languages), 1.0, -1.0)
    landmarks = bits[np.linspace(0, len(bits) - 1, min(LANDMARKS, len(bits))).astype(int)]
    found = np.unpackbits(landmarks, axis=1)
    # Nyström features: similarities to the landmarks, whitened by the landmarks' own kernel.
    value, vector = np.linalg.eigh(kernel(found, found).astype(np.float64))
    good = value > 1e-6 * value.max()
    whiten = vector[:, good] / np.sqrt(value[good])
    features = np.hstack([kernel(np.unpackbits(bits, axis=1), found) @ whiten, np.ones((len(bits), 1))])
    penalty = RIDGE * len(bits) / 100 * np.eye(features.shape[1])
    penalty[-1, -1] = 1e-9  # the constant term is free
    solved = np.linalg.solve(features.T @ features + penalty, features.T @ target)
    return LanguageModel(languages, landmarks, np.vstack([whiten @ solved[:-1], solved[-1:]]))


def classify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score (0 to 1).

    Texts that are null or hold no letter get ``und`` with score 0, and so does every text
    when nothing was learned. Each row is classified from its text alone; equal texts get
    equal answers. No shuffle.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # fixed size: landmarks and weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        names = np.array([*learned.languages, UNKNOWN], object)
        for batch in batches:
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for first, end, data, offsets in text_slices(batch.column(1), rows=256):
                best, score = np.full(end - first, -1), np.zeros(end - first)
                if learned.languages:
                    scores = learned.scores(presence(data, offsets))
                    best = np.where(letters[first:end], scores.argmax(1), -1)
                    score = np.where(best >= 0, np.clip((scores.max(1) + 1) / 2, 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(names[best].tolist(), pa.string()), pa.array(score, pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", "text", has_letter).mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def in_known_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language the model can tell; those marked ``und`` go."""
    name = unused(documents, "rejected")
    rejected = classify(documents, model).where(F.col("lang_pred") == UNKNOWN).select(F.col("doc_id").alias(name)).distinct()
    return documents.join(sized_broadcast(materialize(rejected, "rejected")), F.col("doc_id") == F.col(name), "left_anti")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit(documents.where(~held_out(F.col("doc_id"))))
    return classify(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
