"""End-to-end tests for the five-stage pipeline. All texts and addresses are synthetic."""

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    edge_case_rows,
    corpus,
    replace_random_words,
    random_text,
    tokenizer_path,
    unpacked,
)
from tests.support import rows
from tillhouse.llm.queries import BYTE_TOKENIZER, load_documents

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_packed_output_reflects_every_stage(spark, frame, tmp_path):
    first = random_text(1, 200)
    second = random_text(2, 900)
    passage = random_text(3, 60)
    texts = {
        1: f"{first} {passage}",
        2: "too short",
        3: replace_random_words(f"{first} {passage}", 1, 2),
        4: f"{second} {passage} jo@example.com",
        5: passage,
        6: None,
    }
    docs = frame(
        DOCUMENTS_SCHEMA,
        *((n, text, None, "web", len(text or "")) for n, text in texts.items()),
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    ids_by_doc = {}
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    for doc_id, _, chunk_ids in rows(packed_df, "doc_id", "piece", "ids"):
        ids_by_doc.setdefault(doc_id, []).extend(unpacked(chunk_ids))
    decode = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER)).decode
    assert list(ids_by_doc) == [1, 4] and decode(ids_by_doc[1][:-1]) == texts[1]
    body, _, email = decode(ids_by_doc[4][:-1]).rpartition(" ")
    assert body == second and email != "jo@example.com" and email[2] == "@"


def test_stages_handle_edge_cases_and_preserve_columns(spark):
    docs = corpus(spark, edge_case_rows()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    quality_df, *unchanged_dfs, packed_df = (
        transform(spark, docs, "") for _, transform in corpus_pipeline.STAGES
    )
    assert quality_df.columns == docs.columns and rows(quality_df) == []
    for result_df in unchanged_dfs:
        assert result_df.dtypes == docs.dtypes and rows(result_df) == rows(docs)
    assert packed_df.filter("piece = 0").count() == docs.count()


def test_partitioning_and_row_order_are_independent_of_input_order(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    texts = [(n // 2, f"text {n}") for n in range(60)]
    results = []
    for name, input_rows in {"forward": texts, "backward": texts[::-1]}.items():
        input_df = frame("doc_id bigint, text string", *input_rows).coalesce(1)
        input_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        partitioned_df = load_documents(spark, str(tmp_path / name))
        results.append(
            partitioned_df.withColumn("task", F.spark_partition_id()).collect()
        )
    assert results[0] == results[1] and len({row.task for row in results[0]}) == 4


def test_empty_input_produces_empty_output(spark, frame, tmp_path):
    frame(DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
