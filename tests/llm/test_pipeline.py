"""Tests for the pipeline stages, and for every query on edge-case and empty tables."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clicksieve.llm import queries, stages
from clicksieve.plans.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

N_DOCUMENTS = 602 + len(EDGE_CASE_TEXTS)
EDGE_CASE_ROW_COUNTS = {
    queries.embedding_duplicates: 6,
    queries.quality_scores: N_DOCUMENTS,
    queries.document_languages: N_DOCUMENTS,
    queries.bpe_round_trip: N_DOCUMENTS,
    queries.best_inner_products: 7,
    queries.page_texts: 2 + len(EDGE_CASE_TEXTS),
    queries.personal_data: N_DOCUMENTS,
    queries.simhash_groups: N_DOCUMENTS,
    queries.document_shards: N_DOCUMENTS,
}
CONFLICTING_COLUMNS = (
    "features",
    "score",
    "row",
    "masked",
    "id",
    "node",
    "component_id",
    "tokens",
    "start",
)


@pytest.mark.parametrize(
    "query", [*EDGE_CASE_ROW_COUNTS, queries.packed_pieces, corpus_pipeline.run]
)
def test_empty_tables_return_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize("query", EDGE_CASE_ROW_COUNTS)
def test_edge_case_tables_return_all_rows_without_unexpected_nulls(
    spark, odd_corpus_dir, query
):
    nullable_columns = (
        "doc_id",
        "vec_id",
        "page_id",
        "url",
        "component_id",
        "grown_shard",
    )
    rows = query(spark, odd_corpus_dir).drop(*nullable_columns).collect()
    assert len(rows) == EDGE_CASE_ROW_COUNTS[query]
    assert not any(value is None for row in rows for value in row)


def test_stages_filter_deduplicate_and_mask_without_dropping_clean_documents(
    spark, odd_corpus_dir
):
    docs = spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")
    text, other_text = (
        prose(Random(seed), n_words=n_words) for seed, n_words in ((7, 2000), (8, 150))
    )
    # The email address is synthetic.
    extra_rows = [
        (2000, text),
        (2001, text),
        (2002, f"{text} Kati."),
        (2003, f"{other_text} joe@mail.example"),
    ]
    extra_rows = [
        (doc_id, content, None, None, len(content)) for doc_id, content in extra_rows
    ]
    docs = docs.union(spark.createDataFrame(extra_rows, docs.schema).coalesce(1))
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, odd_corpus_dir))
        assert result.dtypes == docs.dtypes and set(
            result.select(*CONFLICTING_COLUMNS).collect()
        ) == {("mine",) * len(CONFLICTING_COLUMNS)}
        docs, id_counts[name] = result, Counter(
            row.doc_id for row in result.select("doc_id").collect()
        )

    clean_ids = {n for n in range(600) if n % 4} | {2000, 2003}
    assert (
        id_counts["quality_classifier"]
        .keys()
        .isdisjoint({*range(0, 600, 4), 1000, 1001, 1002, None})
    )
    assert [id_counts["language_id"][n] for n in (1, 2001, 2002, 1004)] == [2, 1, 1, 0]
    assert [id_counts["simhash_near_dedup"][n] for n in (1, 2001, 2002)] == [1, 0, 0]
    assert (
        id_counts["pii"] == id_counts["simhash_near_dedup"]
        and id_counts["pii"].keys() >= clean_ids
    )
    masked_text = f"{other_text} <EMAIL>"
    assert docs.filter("doc_id = 2003").select("text", "n_chars").collect() == [
        (masked_text, len(masked_text))
    ]
    assert {
        row.doc_id
        for row in stages.pack_sequences(spark, docs, odd_corpus_dir).collect()
    } == id_counts["pii"].keys()


def test_language_stage_drops_mixed_language_and_non_alphabetic_texts(
    spark, odd_corpus_dir
):
    docs = spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")
    segments = (
        prose(Random(0), lang, 900).encode()[:4000] for lang in ("aa", "bb", "cc")
    )
    mixed_text = b" ".join(segments).decode(errors="ignore")
    docs = docs.union(
        spark.createDataFrame(
            [(2000, mixed_text, None, None, None)], docs.schema
        ).coalesce(1)
    )
    retained_ids = {
        row.doc_id
        for row in stages.keep_known_languages(spark, docs, odd_corpus_dir)
        .select("doc_id")
        .collect()
    }
    assert retained_ids >= {n for n in range(600) if n % 4} and retained_ids.isdisjoint(
        {1000, 1001, 1002, 1004, 2000, None}
    )


def test_filters_keep_non_blank_texts_without_training_data(spark, empty_corpus_dir):
    docs = spark.createDataFrame(
        [(1, "some words", None), (2, " ", None)],
        "doc_id bigint, text string, lang string",
    )
    for stage in (stages.keep_good_quality, stages.keep_known_languages):
        assert stage(spark, docs.coalesce(1), empty_corpus_dir).collect() == [
            (1, "some words", None)
        ]


def test_masking_and_packing_preserve_edge_case_rows(spark, odd_corpus_dir):
    docs = spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")
    assert Counter(
        stages.mask_personal_data(spark, docs, odd_corpus_dir).collect()
    ) == Counter(docs.collect())
    assert (
        stages.pack_sequences(spark, docs, odd_corpus_dir).filter("start = 0").count()
        == N_DOCUMENTS
    )


def test_pipeline_retains_most_documents_and_packs_without_truncation(
    spark, sample_dir
):
    pieces = corpus_pipeline.run(spark, sample_dir)
    token_counts = pieces.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert 700 < len(token_counts) < 900 and all(
        total == packed for _, total, packed in token_counts
    )
    low_quality_df = spark.read.parquet(f"{sample_dir}/labels.parquet").filter(
        "quality = 0"
    )
    assert low_quality_df.join(pieces, "doc_id", "left_semi").count() <= 2
