"""Tests for the quality and language classifiers, evaluated on held-out texts."""

from __future__ import annotations

from dataclasses import replace
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicksieve.llm import language, quality, queries
from clicksieve.llm.text_features import MEASURES, feature_matrix
from clicksieve.llm.training import (
    bounded_sample,
    hash_to_unit_interval,
    sigmoid,
    softmax,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, evaluate_column


def table(spark, data_dir: str, name: str):
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(
            spark.range(0, 5000, 1, n), hash_to_unit_interval("id") * 5000, 100
        )
        for n in (1, 7)
    )
    assert first == second and first.num_rows == 100


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["to to to be", "be or not"]
    batch_features = feature_matrix(pa.array(texts))
    assert np.isfinite(batch_features).all()
    assert np.array_equal(
        batch_features, np.vstack([feature_matrix(pa.array([text])) for text in texts])
    )
    assert batch_features[-2, MEASURES.index("stutter")] ** 2 == pytest.approx(2 / 4)


@pytest.mark.parametrize("shift, sign", [(1.0, 1), (-4.0, -1)])
def test_non_negative_risk_gradients_match_finite_differences(shift, sign):
    rng, prior = np.random.default_rng(0), 0.6
    margins = [rng.normal(size=5), rng.normal(shift, size=8)]

    def objective(positive: np.ndarray, unlabelled: np.ndarray) -> float:
        negative_risk = sigmoid(unlabelled).mean() - prior * sigmoid(positive).mean()
        assert np.sign(negative_risk) == sign
        return (
            prior * sigmoid(-positive).mean() + negative_risk
            if negative_risk >= 0
            else -negative_risk
        )

    steps = [rng.normal(0, 1e-7, len(margin)) for margin in margins]
    predicted_change = sum(
        gradient @ step
        for gradient, step in zip(
            quality.non_negative_risk_gradients(prior)(*margins), steps
        )
    )
    assert objective(*map(np.add, margins, steps)) - objective(
        *margins
    ) == pytest.approx(predicted_change, rel=1e-4)


@pytest.mark.parametrize("trusted, prior", [(1, 0.75), (0, 0.25)])
def test_prior_and_predictions_match_trusted_class(
    spark, odd_corpus_dir, trusted, prior
):
    labels = (
        table(spark, odd_corpus_dir, "labels")
        .filter(F.col("quality") == trusted)
        .withColumn("quality", F.lit(1))
    )
    docs = table(spark, odd_corpus_dir, "documents").selectExpr(
        "*", "0 as features", "0 as trusted", "0 as half"
    )
    model, features = queries.train_quality_classifier(docs, labels)
    holdout_df = features.filter(
        queries.is_quality_holdout() & (F.col("doc_id") < 1000)
    )
    is_correct = (model.score("features") >= queries.MIN_QUALITY) == (
        (F.col("doc_id") % 4 != 0) == bool(trusted)
    )
    assert model.prior == pytest.approx(prior, abs=0.06)
    assert holdout_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.95


def test_quality_scores_ignore_holdout_and_negative_labels(spark, sample_dir):
    docs = table(spark, sample_dir, "documents")
    labels = table(spark, sample_dir, "labels")
    rows = queries.quality_scores(spark, sample_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.95
    )
    model, features = queries.train_quality_classifier(
        docs, labels.filter(~queries.is_quality_holdout() & (labels.quality == 1))
    )
    scores = dict(features.select("doc_id", model.score("features")).collect())
    assert [row.score for row in rows] == [scores[row.doc_id] for row in rows]


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = language.LanguageModel.untrained(("a", "b", "c"), 3, rng)
    model = language.LanguageModel(
        model.languages, *(values.astype(float) for values in model.parameters())
    )
    windows = rng.integers(
        0, 256, (6, language.WINDOW_BYTES + max(language.FILTER_WIDTHS) - 1), np.uint8
    )
    labels = np.arange(6) % 3

    def loss(network: language.LanguageModel) -> float:
        return -np.log(softmax(network.logits(windows))[np.arange(6), labels]).mean()

    param_names = ("embedding", "filters", "filter_bias", "output", "output_bias")
    for name, values, gradient in zip(
        param_names, model.parameters(), model.gradients(windows, labels)
    ):
        step = rng.normal(0, 1e-8, values.shape) * ((values != 0) | (name != "filters"))
        loss_change = loss(replace(model, **{name: values + step})) - loss(model)
        assert loss_change == pytest.approx((gradient * step).sum(), rel=1e-3, abs=0)


def test_identify_language_uses_full_text_and_handles_edge_cases(spark, odd_corpus_dir):
    docs = table(spark, odd_corpus_dir, "documents").selectExpr(
        "*", "0 as excerpt", "0 as count"
    )
    model = language.fit_language_model(docs, max_documents=200, steps=150)
    rng = Random(5)
    cases = {
        prose(rng, lang, n_words): lang
        for lang in ("aa", "bb", "cc")
        for n_words in (5, 50)
    }
    cases[prose(rng, "aa", 3000) + prose(rng, "bb", 200_000)] = "bb"
    cases |= dict.fromkeys([None, "", " ", "12345 !!! 🙂"], "und")
    predictions = evaluate_column(
        spark, [*cases, *EDGE_CASE_TEXTS], language.identify_language("text", model)
    )
    assert [row.lang for row in predictions[: len(cases)]] == list(cases.values())
    assert all(
        row.score == 0 if row.lang == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )


@pytest.mark.parametrize(
    "text, lang", [("bb 0", "bb"), (None, "bb"), ("", "bb"), (None, "cc")]
)
def test_language_sample_ignores_duplicate_and_missing_texts(spark, text, lang):
    texts = [
        (f"{name} {number}", name)
        for name, count in {"aa": 500, "bb": 20}.items()
        for number in range(count)
    ]
    distinct_df = spark.createDataFrame(texts, "text string, lang string").coalesce(2)
    skewed_df = distinct_df.union(spark.range(100_000).select(F.lit(text), F.lit(lang)))
    sample = language._sample_excerpts(skewed_df, 100, 64)
    assert sample["lang"].to_pylist().count("bb") == 20 and sample.num_rows <= 100
    assert (
        sample.to_pylist()
        == language._sample_excerpts(distinct_df, 100, 64).to_pylist()
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], ("und", 0)),
        ([(None, "aa"), ("x", None)], ("und", 0)),
        ([("x", "aa")], ("aa", 1)),
    ],
)
def test_language_model_handles_insufficient_training_data(spark, rows, expected):
    model = language.fit_language_model(
        spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    )
    assert tuple(model.predict(pa.array(["some text"]))[0].as_py().values()) == expected


def test_document_languages_are_accurate_on_holdout(spark, sample_dir):
    docs = table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, sample_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
