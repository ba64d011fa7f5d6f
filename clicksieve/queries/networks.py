"""Queries that detect coordinated bot networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import collusion
from clicksieve.queries.common import ACTIONS_CTE, read_stored_actions
from clicksieve.sources.tables import read_table

_HITS_CTE = f"""{ACTIONS_CTE}, hits AS MATERIALIZED (
    SELECT ip, dense_rank() OVER (ORDER BY category_id, w) AS target, count(*) OVER (PARTITION BY ip) AS targets
    FROM actions WHERE category_id IS NOT NULL GROUP BY ip, category_id, w HAVING count(*) > 6
)"""


def _load_target_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return collusion.target_hits(read_stored_actions(spark, data_dir))


LOCKSTEP_IP_PAIRS_SQL = f"""
WITH {_HITS_CTE}
SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared_targets, count(*) / (a.targets + b.targets - count(*)) AS overlap
FROM hits a JOIN hits b ON a.target = b.target AND a.ip < b.ip
GROUP BY a.ip, b.ip, a.targets, b.targets HAVING count(*) >= 3
"""


def lockstep_ip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP pairs that share at least three (category, window) attack targets."""
    return collusion.find_lockstep_pairs(_load_target_hits(spark, data_dir))


SIMILAR_CATEGORY_SETS_SQL = f"""
WITH {ACTIONS_CTE}, visited AS (
    SELECT ip, category_id, count(*) OVER (PARTITION BY ip) AS size FROM actions
    WHERE category_id IS NOT NULL GROUP BY ip, category_id QUALIFY size > 10
)
SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM visited a JOIN visited b ON a.category_id = b.category_id AND a.ip < b.ip
GROUP BY a.ip, b.ip, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""


def similar_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP pairs whose category sets have high Jaccard similarity, suggesting one bot using both addresses."""
    return collusion.find_similar_ip_pairs(read_stored_actions(spark, data_dir))


BOT_RINGS_SQL = f"""
WITH RECURSIVE {_HITS_CTE}, links AS MATERIALIZED (
    SELECT a.ip, b.ip AS other, target FROM hits a JOIN hits b USING (target) WHERE a.ip <> b.ip
), reached AS (
    SELECT ip, ip AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (ip) WHERE origin < other
), members AS (
    SELECT ip, min(origin) AS ring_id FROM reached GROUP BY ip
)
SELECT ip, ring_id, ring_size, ring_targets FROM members JOIN (
    SELECT ring_id, count(DISTINCT ip) AS ring_size, count(DISTINCT target) AS ring_targets
    FROM members JOIN links USING (ip) GROUP BY ring_id
) USING (ring_id)
"""


def bot_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of IPs linked by shared targets, even if members attack at different times."""
    return collusion.find_collusion_rings(_load_target_hits(spark, data_dir))


RISK_PROPAGATION_SQL = f"""
WITH RECURSIVE {_HITS_CTE}, attacks AS MATERIALIZED (
    SELECT ip, target, coalesce(is_bot, false) AS known_bot FROM hits LEFT JOIN ip_labels USING (ip)
), risks AS (
    SELECT DISTINCT 0 AS step, ip, known_bot, known_bot::INT::DOUBLE AS risk FROM attacks
    UNION ALL
    SELECT step + 1, ip, known_bot, 0.15 * known_bot::INT + 0.85 * avg(heat)
    FROM (SELECT step, target, avg(risk) AS heat FROM risks JOIN hits USING (ip) WHERE step < 10 GROUP BY ALL)
    JOIN attacks USING (target) GROUP BY step, ip, known_bot
)
SELECT ip, known_bot, risk FROM risks WHERE step = 10
"""


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each attacking IP by propagating risk from known bots through shared targets for ten iterations."""
    return collusion.propagate_risk(
        _load_target_hits(spark, data_dir), read_table(spark, data_dir, "ip_labels")
    )


DENSE_ATTACK_CORE_SQL = f"""
WITH RECURSIVE {_HITS_CTE}, peeled AS (
    SELECT ip, target, targets, false AS stable FROM hits
    UNION ALL
    SELECT ip, target, targets, bool_and(strong) OVER () FROM (
        SELECT *, count(*) OVER (PARTITION BY ip) >= 3 AND count(*) OVER (PARTITION BY target) >= 3 AS strong
        FROM peeled WHERE NOT stable
    ) QUALIFY strong
)
SELECT ip, count(*) AS core_targets, targets AS all_targets FROM peeled WHERE stable GROUP BY ip, targets
"""


def dense_attack_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tightly coordinated IPs in the k-core (k=3) of the IP-target graph, pruning coincidental overlaps."""
    return collusion.find_dense_core(_load_target_hits(spark, data_dir))
