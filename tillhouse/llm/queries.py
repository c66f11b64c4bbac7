"""Queries that run the operators with production settings on a directory of tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    byte_bpe,
    jaccard_join,
    licenses,
    neighbours,
    packing,
    pii,
    quality_rules,
    substring_dedup,
    token_files,
)
from tillhouse.sources.tables import read_table, repartition_small_scan
from tillhouse.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKED_END_ID = 0
STORED_END_ID = 2
TOKEN_LIMIT = 512
PSEUDONYM_KEY_SETTING = "spark.tillhouse.pii.secret"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``documents``, partitioned to use every core, in a row order that is stable on retry."""
    scan_df = read_table(spark, data_dir, "documents")
    repartitioned_df = repartition_small_scan(scan_df, "doc_id")
    return (
        scan_df
        if repartitioned_df is scan_df
        else repartitioned_df.sortWithinPartitions("doc_id", "text")
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key from the session config. If unset, warn and fall back to a public trial key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reverse the pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return (key or "public trial key").encode()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return each chunk's position."""
    chunks_df = packing.chunk_documents(
        load_documents(spark, data_dir), BYTE_TOKENIZER, PACKED_END_ID
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files, read them back and return a summary per document."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, WORD_TOKENIZER, output_dir, STORED_END_ID)
    stored_df = token_files.read_token_files(spark, output_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE ids and of the decoded text."""
    encoded_df = byte_bpe.encode(
        load_documents(spark, data_dir), MULTILINGUAL_RANKS, and_decode=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymised, along with the replaced spans."""
    pseudonymised_df = pii.pseudonymise(
        load_documents(spark, data_dir), get_pseudonym_key(spark), spans="spans"
    )
    return pseudonymised_df.select(
        "doc_id", "text", F.size("spans").alias("n_replaced"), "spans"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text stats, whether it fails a base rule and whether it passes all."""
    base_rules = F.lit([rule.name for rule in quality_rules.BASE_RULES])
    return quality_rules.assess(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with duplicate paragraphs and substrings removed, and the removed spans."""
    deduplicated_df = substring_dedup.deduplicate_substrings(
        load_documents(spark, data_dir), spans="removed_spans"
    )
    n_removed = F.aggregate(
        "removed_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated_df.select(
        "doc_id", "text", n_removed.alias("n_chars_removed"), "removed_spans"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, labelled by its smallest id."""
    return jaccard_join.find_similar_documents(load_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence notices detected in each document and their licence families."""
    return licenses.detect_licenses(read_table(spark, data_dir, "documents"))
