"""Queries that train and apply machine learning models on traffic data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.models import bots, unsupervised
from clicksieve.operators.profile import build_window_profile
from clicksieve.queries.common import (
    new_checkpoint_and_output_paths,
    new_output_path,
    read_stored_actions,
    stream_stored_actions,
)
from clicksieve.sources.tables import read_table
from clicksieve.streaming.closed_windows import start_window_scoring


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each IP's bot probability with a classifier trained on the behaviour of labelled IPs."""
    labels = read_table(spark, data_dir, "ip_labels")
    return bots.classify_ips(
        build_window_profile(read_stored_actions(spark, data_dir)),
        labels,
        new_output_path(spark),
    )


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs into six behavioural clusters using unsupervised learning."""
    return unsupervised.cluster_ips_by_behaviour(read_stored_actions(spark, data_dir))


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per IP and window using a model fitted on all windows."""
    return unsupervised.anomaly_scores(
        build_window_profile(read_stored_actions(spark, data_dir))
    )


def model_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot model on stored traffic and use it to score the stream's closed windows."""
    model_path = new_output_path(spark)
    labels = read_table(spark, data_dir, "ip_labels")
    bots.fit_window_model(
        build_window_profile(read_stored_actions(spark, data_dir)), labels
    ).save(spark, model_path)
    checkpoint_path, output_path = new_checkpoint_and_output_paths(spark)
    start_window_scoring(
        stream_stored_actions(spark, data_dir), checkpoint_path, output_path, model_path
    ).wait()
    return spark.read.parquet(output_path)
