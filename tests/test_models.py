from __future__ import annotations

import hashlib
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clicksieve.functions.address import is_held_out
from clicksieve.models import bots, unsupervised
from clicksieve.operators.profile import build_window_profile
from clicksieve.queries import learning
from clicksieve.queries.common import (
    IS_WINDOW_CLOSED,
    PROFILE_CTE,
    epoch_to_timestamp_sql,
    read_stored_actions,
)
from clicksieve.queries.traffic import shared_gateway_ips
from clicksieve.sources.tables import read_table
from tests.builders import make_actions_df, make_actions, make_df, rows
from tests.compare import assert_same_table, run_sql


def held_out(ip: str) -> bool:
    return hashlib.md5(ip.encode()).hexdigest()[0] in "0123"


@pytest.fixture(scope="module")
def is_bot(sample_dir) -> pd.Series:
    return (
        run_sql("FROM ip_labels WHERE is_bot IS NOT NULL", sample_dir)
        .to_pandas()
        .set_index("ip")
        .is_bot
    )


def area_under_curve(scored, is_bot: pd.Series) -> float:
    """Compute ROC AUC by comparing the maximum scores of every (bot, human) IP pair."""
    labelled = (
        scored.select("ip", "score")
        .toPandas()
        .groupby("ip")
        .max()
        .join(is_bot, how="inner")
    )
    differences = np.subtract.outer(
        labelled.score[labelled.is_bot].values, labelled.score[~labelled.is_bot].values
    )
    assert min(differences.shape) >= 30
    return (np.sign(differences).mean() + 1) / 2


def test_classifier_meets_min_holdout_auc_without_label_leakage(
    spark, sample_dir, tmp_path, is_bot
):
    profile = build_window_profile(read_stored_actions(spark, sample_dir))
    labels = read_table(spark, sample_dir, "ip_labels")
    scored = bots.classify_ips(profile, labels, f"{tmp_path}/model")
    for ip, split, score in rows(scored):
        assert split == (
            "unlabelled" if ip not in is_bot else "test" if held_out(ip) else "train"
        )
        assert 0 <= score <= 1
    auc = area_under_curve(scored.where("split = 'test'"), is_bot)
    assert auc >= 0.9
    assert json.loads((tmp_path / "model" / "quality.json").read_text())[
        "auc"
    ] == pytest.approx(auc)

    reloaded_scores = bots.build_ip_features(profile).select(
        "ip", bots.BotModel.load(spark, f"{tmp_path}/model").score()
    )
    assert rows(reloaded_scores) == rows(scored, "ip", "score")
    flipped_labels = labels.withColumn(
        "is_bot", F.col("is_bot") != is_held_out(F.col("ip"))
    )
    assert rows(
        bots.classify_ips(profile, flipped_labels, f"{tmp_path}/flipped")
    ) == rows(scored)


def test_single_class_labels_produce_constant_score(spark, awkward_dir, tmp_path):
    bot_labels = read_table(spark, awkward_dir, "ip_labels").where("is_bot")
    scored = bots.classify_ips(
        build_window_profile(read_stored_actions(spark, awkward_dir)),
        bot_labels,
        str(tmp_path),
    )
    assert set(rows(scored, "score")) == {(0.5,)}


def test_model_fits_with_two_training_examples(spark):
    schema = "clicks bigint, views bigint, is_bot boolean, weight int"
    examples = make_df(spark, schema, [(9, 1, True, 1), (0, 1, False, 1)])
    model = bots.BotModel.fit(examples, ["clicks", "views"])
    (_, human_score), (_, bot_score) = rows(examples.select("is_bot", model.score()))
    assert 0 <= human_score < 0.5 < bot_score <= 1


def test_window_model_meets_min_holdout_auc(spark, sample_dir, is_bot):
    scored = learning.model_scoring_stream(spark, sample_dir)
    windows_sql = f"WITH {PROFILE_CTE} SELECT ip, {epoch_to_timestamp_sql('w')} AS window_start, actions FROM profile WHERE {IS_WINDOW_CLOSED}"
    assert_same_table(scored.drop("score"), run_sql(windows_sql, sample_dir))
    assert area_under_curve(scored, is_bot[is_bot.index.map(held_out)]) >= 0.85


def test_window_anomaly_scores_rank_bots_above_humans(spark, sample_dir, is_bot):
    scored = learning.window_anomaly_scores(spark, sample_dir)
    count_cols = ["clicks", "views", "categories", "top_count"]
    windows_sql = f"WITH {PROFILE_CTE} SELECT ip, {epoch_to_timestamp_sql('w')} AS window_start, {', '.join(count_cols)} FROM profile"
    assert_same_table(scored.drop("score"), run_sql(windows_sql, sample_dir))
    assert np.isfinite(rows(scored, "score")).all()
    assert len(set(rows(scored, *count_cols, "score"))) == len(
        set(rows(scored, *count_cols))
    )
    assert area_under_curve(scored, is_bot) >= 0.85


def test_known_bots_are_not_classified_as_shared_gateways(spark, sample_dir, is_bot):
    labels = [
        is_bot[ip]
        for (ip,) in rows(shared_gateway_ips(spark, sample_dir), "ip")
        if ip in is_bot
    ]
    assert labels
    assert not any(labels)


def test_clusters_are_compact_and_ips_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    clustered = learning.behaviour_clusters(spark, sample_dir)
    features_sql = f"""
        WITH {PROFILE_CTE}
        SELECT ip, count(*) AS actions, max(profile.actions) AS peak_actions,
            count(DISTINCT category_id) AS categories, count(*) FILTER (type = 'click') / count(*) AS click_share
        FROM actions JOIN profile USING (ip, w) GROUP BY ip
    """
    assert_same_table(clustered.drop("cluster_id"), run_sql(features_sql, sample_dir))

    ips = clustered.toPandas()
    features = np.c_[
        np.log(ips.actions),
        np.log(ips.peak_actions),
        np.log1p(ips.categories),
        ips.click_share,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(ips.cluster_id) == set(range(6))
    centroids = np.array(
        [features[ips.cluster_id == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == ips.cluster_id).mean() >= 0.95
    assert (
        squared_distances[ips.index, ips.cluster_id].sum() <= 0.35 * (features**2).sum()
    )


def test_unsupervised_models_handle_zero_variance_features(spark):
    actions = make_actions_df(
        spark, [row for ip in "abc" for row in make_actions(ip, "view", 3)]
    )
    assert (
        rows(unsupervised.cluster_ips_by_behaviour(actions), "cluster_id") == [(0,)] * 3
    )
    assert (
        rows(unsupervised.anomaly_scores(build_window_profile(actions)), "score")
        == [(0.0,)] * 3
    )
