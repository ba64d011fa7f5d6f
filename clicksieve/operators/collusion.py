"""Detection of coordinated activity across IPs.

A *target* is one category in one window. An IP *hits* it by exceeding rule 2's repeat threshold. Hits form
a bipartite graph of IPs and targets, which is processed directly to avoid linking a target's IPs pairwise.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.operators.profile import FIVE_MINUTES, Windowing, count_by_category
from clicksieve.operators.rules import CombinedRule, ThreeRules
from clicksieve.plans.graph import find_bipartite_core, find_connected_components
from clicksieve.plans.set_join import OverlapThresholds, find_overlapping_sets
from clicksieve.plans.skew import skew_join
from clicksieve.plans.workspace import materialize

_CHECKPOINT_INTERVAL = 2


def target_hits(
    actions: DataFrame,
    max_repeats: int = ThreeRules.max_repeats,
    windowing: Windowing = FIVE_MINUTES,
) -> DataFrame:
    """Return one row per ``ip`` and ``target`` with more than ``max_repeats`` actions."""
    target = F.concat_ws(":", F.unix_seconds("window.start"), "category_id").alias(
        "target"
    )
    category_counts = count_by_category(
        actions.filter(F.col("category_id").isNotNull()), windowing
    )
    return category_counts.filter(F.col("actions") > max_repeats).select("ip", target)


def _with_attackers(hits: DataFrame) -> DataFrame:
    """Add each target's IP count as ``attackers`` and its minimum IP as ``leader``."""
    target_stats = hits.groupBy("target").agg(
        F.count("*").alias("attackers"), F.min("ip").alias("leader")
    )
    return skew_join(hits, target_stats, ["target"])


def find_lockstep_pairs(hits: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return all pairs of IPs with at least ``min_shared`` targets in common."""
    pairs = find_overlapping_sets(
        hits.select("ip", "target").toDF("id", "token"),
        OverlapThresholds(min_shared=min_shared),
    )
    return pairs.toDF("ip_a", "ip_b", "shared_targets", "overlap")


def find_similar_ip_pairs(
    actions: DataFrame,
    min_similarity: float = 0.8,
    category_threshold: int = CombinedRule.max_categories,
) -> DataFrame:
    """Return IP pairs whose category sets exceed ``category_threshold`` in size and meet Jaccard ``min_similarity``."""
    ip_categories = (
        actions.filter(F.col("category_id").isNotNull())
        .select("ip", "category_id")
        .distinct()
    )
    thresholds = OverlapThresholds(
        min_jaccard=Fraction(min_similarity).limit_denominator(),
        min_size=category_threshold + 1,
    )
    return (
        find_overlapping_sets(ip_categories.toDF("id", "token"), thresholds)
        .drop("shared")
        .toDF("ip_a", "ip_b", "similarity")
    )


def find_collusion_rings(hits: DataFrame) -> DataFrame:
    """Find connected components of IPs linked by shared targets, using each one's minimum IP as ``ring_id``."""
    shared_hits = materialize(
        _with_attackers(hits).filter(F.col("attackers") > 1).select("ip", "leader")
    )
    is_leader = F.col("ip") == F.col("leader")
    components = find_connected_components(
        shared_hits.filter(~is_leader).toDF("node", "parent")
    ).toDF("ip", "root")
    members = (
        shared_hits.groupBy("ip")
        .agg(F.count_if(is_leader).alias("led"))
        .join(components, "ip", "left")
        .select("ip", F.coalesce("root", "ip").alias("ring_id"), "led")
    )
    ring_stats = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"), F.sum("led").alias("ring_targets")
    )
    return skew_join(members, ring_stats, ["ring_id"]).select(
        "ip", "ring_id", "ring_size", "ring_targets"
    )


def find_dense_core(
    hits: DataFrame, min_targets: int = 3, min_attackers: int = 3
) -> DataFrame:
    """Return the IPs that remain after iteratively pruning IPs and targets below their minimum degree."""
    hits = materialize(hits)
    core = find_bipartite_core(hits, {"target": min_attackers, "ip": min_targets})
    core_degrees = core.groupBy("ip").agg(F.count("*").alias("core_targets"))
    return core_degrees.join(
        hits.groupBy("ip").agg(F.count("*").alias("all_targets")), "ip"
    )


def propagate_risk(
    hits: DataFrame,
    labels: DataFrame,
    num_iterations: int = 10,
    prior_weight: float = 0.15,
) -> DataFrame:
    """Compute each attacking IP's ``risk``, from 0 to 1, by label propagation from known bots.

    In each iteration, a target takes the mean risk of its IPs, and an IP takes a weighted average of its
    prior and its targets' mean risk. Targets hit by a single IP only return that IP's own risk, so they
    are collapsed into one weighted edge per IP before iterating.
    """
    exclusive_target = F.when(F.col("attackers") == 1, F.concat(F.lit("alone:"), "ip"))
    known_bots = labels.filter("is_bot").select(
        "ip", F.col("is_bot").alias("known_bot")
    )
    weighted_edges = (
        _with_attackers(hits)
        .groupBy("ip", F.coalesce(exclusive_target, "target").alias("target"))
        .count()
    )
    edges = materialize(
        skew_join(weighted_edges, known_bots, ["ip"], "left").fillna(
            {"known_bot": False}
        )
    )

    prior = F.col("known_bot").cast("double")
    mean_target_risk = F.sum(F.col("count") * F.col("heat")) / F.sum("count")
    ip_risks = edges.select("ip", "known_bot").distinct().withColumn("risk", prior)
    for iteration in range(num_iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            ip_risks = materialize(ip_risks)
        edge_risks = skew_join(edges, ip_risks.select("ip", "risk"), ["ip"])
        target_risks = edge_risks.groupBy("target").agg(F.avg("risk").alias("heat"))
        ip_risks = (
            skew_join(edges, target_risks, ["target"])
            .groupBy("ip", "known_bot")
            .agg(
                (prior_weight * prior + (1 - prior_weight) * mean_target_risk).alias(
                    "risk"
                )
            )
        )
    return ip_risks
