"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and works on all that its
predecessor kept.  ``run`` writes every stage's result to the shared
checkpoint folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import language, line_dedup, packing, repeated_text, simhash
from ledgerlens.llm.scratch import settled


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.keep_identified(docs, language.train(docs.select("text", "lang")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier passage of three lines or more."""
    return line_dedup.remove_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove strings of 200 bytes that occur more than once."""
    return repeated_text.clean_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("repeated-string removal", without_repeated_strings),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(lambda stage=stage, docs=docs: stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
