"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its output is materialized as Parquet in shared storage and read back, so losing an executor
requires recomputing at most the current stage.

Every stage handles texts of any length without truncation and accepts empty input. Rows with a
null ID are never treated as duplicates, and identical rows are handled consistently. Ties are
broken by keeping the smallest ID. All stages except the last preserve every input column,
regardless of its name or null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    jaccard_join,
    packing,
    pii,
    quality_rules,
    queries,
    substring_dedup,
)
from tillhouse.operators.categories import resolve_name_collisions
from tillhouse.storage.scratch import stage, temporary_stages


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are dropped."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each group of exact or near duplicates. Blank texts never match."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and substrings, then recompute ``n_chars``.

    A document is dropped only if all its text is removed. Null and empty texts are left unchanged.
    """
    (spans_col,) = resolve_name_collisions(docs, ["spans"])
    deduped_df = substring_dedup.deduplicate_substrings(docs, spans=spans_col)
    filtered_df = deduped_df.filter(
        (F.size(spans_col) == 0) | (F.col("text") != "")
    ).drop(spans_col)
    return filtered_df.withColumn("n_chars", F.length("text").cast("bigint"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length. No rows are dropped."""
    return pii.pseudonymise(docs, queries.get_pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token IDs and its position in a packed sequence.

    Use ``packing.sequences`` to concatenate the chunks. A null or empty text produces one chunk
    containing only the end-of-document token.
    """
    chunks_df = packing.chunk_documents(
        docs, queries.BYTE_TOKENIZER, queries.PACKED_END_ID
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_text),
    ("pii", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces no rows."""
    docs = queries.load_documents(spark, sf_dir)
    with temporary_stages(spark) as temp_stage:
        for stage_num, (_, transform) in enumerate(STAGES, start=1):
            docs = (stage if stage_num == len(STAGES) else temp_stage)(
                transform(spark, docs, sf_dir)
            )
    return docs
