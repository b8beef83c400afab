"""From raw documents to training windows: five stages, each on all that the one before kept.

Run it with ``run(spark, tables_dir)``; the result has one row per packed piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.llm.byte_bpe import tokenizer_definition
from runway.llm.exact_dedup import without_copies
from runway.llm.language_id import fit, in_known_language
from runway.llm.near_dedup import without_near_duplicates
from runway.llm.packing import packed
from runway.llm.repeats import without_repeats
from runway.session import materialize
from runway.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 80


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return in_known_language(docs, fit(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs, SHINGLE_WORDS, SIMILARITY)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have."""
    return without_repeats(docs)


def training_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in training windows."""
    return packed(docs, tokenizer_definition())


STAGES = [("language", known_languages), ("exact copies", exact_copies), ("near copies", near_copies),
          ("repeated passages", repeated_passages), ("packing", training_windows)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
