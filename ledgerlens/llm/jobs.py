"""Runnable jobs: each applies one operator to the ``documents`` table of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, collocations, exact_dedup, id_files, language, line_dedup, packing, quality, repeated_text, set_join, sharding, simhash
from ledgerlens.session import checkpoint_root


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every set of equal texts, through a digest index of their own."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    index = exact_dedup.DigestIndex(spark, f"{warehouse}/digest-index-{uuid.uuid4().hex}")
    return exact_dedup.deduplicate(_documents(spark, folder), index)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because a string of 200 bytes repeats."""
    return repeated_text.remove_repeats(_documents(spark, folder)).drop("key", "kept_text")


def byte_level_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes that they decode to, as digests."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(_documents(spark, folder), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and the verdict on it and its source."""
    return quality.judge(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, folder), _tokenizer("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    documents = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(documents.where(~held_out).select("text", "lang"))
    return language.identify(documents, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier passage."""
    return line_dedup.remove_repeated_lines(_documents(spark, folder), with_counts=True)


def compressed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to compressed files, and check every document's ids as read back."""
    path = f"{checkpoint_root(spark)}/llm/token-ids-{uuid.uuid4().hex}"
    id_files.write_ids(_documents(spark, folder), path, _tokenizer("byte_bpe_50k.json"))
    return id_files.read_ids(spark, path).select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates that it belongs to."""
    return simhash.near_duplicates(_documents(spark, folder)).drop("key", "component")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count of every document and the group of nearly equal documents that it belongs to."""
    return set_join.similar_sets(_documents(spark, folder))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return collocations.collocations(_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return sharding.shard(_documents(spark, folder), shards=8).select("*", law, grown)
