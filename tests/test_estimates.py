"""Compare sketch estimates with exact counts, using enough rows to force approximation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicksieve.jobs.traffic import store_reach_summaries
from clicksieve.operators import sketches
from clicksieve.operators.parsing import filter_valid_actions
from clicksieve.operators.profile import build_window_profile
from clicksieve.operators.rules import CombinedRule
from clicksieve.operators.sessions import find_flagged_sessions
from clicksieve.queries import streams, traffic
from clicksieve.queries.common import (
    ACTIONS_CTE,
    IS_WINDOW_CLOSED,
    PROFILE_CTE,
    read_stored_actions,
)
from clicksieve.queries.tuning import approx_threshold_quantiles
from tests.builders import T0, make_actions_df, make_actions, make_category_views, rows
from tests.compare import run_sql


@pytest.fixture(scope="module")
def actions(spark):
    """Generate three days of skewed traffic, with a few hot keys and a long tail in both IPs and categories."""
    return filter_valid_actions(
        spark.range(0, 400_000, 1, 8).select(
            (T0 + F.col("id") % 3 * 86_400 + F.col("id") % 900).alias("unix_time"),
            F.floor(F.pow(3_000, F.rand(1))).cast("string").alias("category_id"),
            F.floor(F.pow(10**7, F.rand(20))).cast("string").alias("ip"),
            F.lit("view").alias("type"),
        )
    )


@pytest.fixture(scope="module")
def exact(actions):
    actions_pdf = actions.drop("ts").toArrow().to_pandas()
    return actions_pdf.assign(
        action_day=actions_pdf.unix_time.astype("datetime64[s]").dt.date
    )


def fraction_outside_tolerance(estimates, exact_values, tolerance: float) -> float:
    return (
        abs(estimates - exact_values) > np.maximum(2, tolerance * exact_values)
    ).mean()


def test_reach_is_accurate_after_merging_incremental_loads(actions, exact, tmp_path):
    for parity in (0, 1, 1):
        summaries = store_reach_summaries(
            actions.where(f"unix_time % 2 = {parity}"), str(tmp_path), f"load-{parity}"
        )
    key_cols = ["category_id", "action_day"]
    estimates = (
        sketches.estimate_reach(summaries)
        .toArrow()
        .to_pandas()
        .set_index(key_cols)
        .sort_index()
    )
    daily_counts = exact.groupby(key_cols).ip.agg(["size", "nunique"])
    new_ip_counts = (
        exact.sort_values("action_day")
        .drop_duplicates(["category_id", "ip"])
        .groupby(key_cols)
        .size()
    )
    cumulative_ip_counts = (
        new_ip_counts.reindex(daily_counts.index, fill_value=0)
        .groupby("category_id")
        .cumsum()
    )
    assert estimates.actions.to_dict() == daily_counts["size"].to_dict()
    assert cumulative_ip_counts.max() > 15_000
    assert (
        fraction_outside_tolerance(estimates.daily_ips, daily_counts["nunique"], 0.05)
        == 0
    )
    assert (
        fraction_outside_tolerance(estimates.ips_to_date, cumulative_ip_counts, 0.05)
        == 0
    )
    assert summaries.select(F.max(F.length("ips"))).first()[0] < 17_000


def test_heavy_hitter_estimates_are_within_error_bounds(actions, exact):
    counts = exact.groupby(["action_day", "ip"]).size()
    totals = exact.groupby("action_day").size()
    shares = counts / totals
    actual = rows(sketches.find_heavy_hitter_ips(actions))
    assert (
        set(shares[shares > 0.002].index)
        <= {row[:2] for row in actual}
        <= set(shares[shares >= 0.001].index)
    )
    for day, ip, estimate, total in actual:
        assert total == totals[day]
        assert abs(estimate - counts[day, ip]) <= 0.001 * total


def test_category_spread_estimate_detects_ips_with_many_categories(actions):
    exact_profile = build_window_profile(actions).withColumnRenamed(
        "categories", "truth"
    )
    joined = (
        exact_profile.join(
            sketches.estimate_category_spread(actions), ["ip", "window_start"], "left"
        )
        .toArrow()
        .to_pandas()
    )
    assert joined.truth.max() > 500
    assert joined[joined.truth >= 13].categories.notna().all()
    assert fraction_outside_tolerance(joined.categories, joined.truth, 0.15) == 0


def query_exact_values(sql: str, data_dir: str) -> dict[tuple, tuple]:
    return {
        row[:2]: row[2:] for row in zip(*run_sql(sql, data_dir).to_pydict().values())
    }


DATED_ACTIONS = f"WITH {ACTIONS_CTE}, dated AS (SELECT *, make_timestamp(unix_time * 1000000)::DATE AS day FROM actions)"


def test_approx_category_reach_is_within_tolerance(spark, sample_dir):
    counts_sql = "count(*), count(DISTINCT ip)"
    exact = query_exact_values(
        f"{DATED_ACTIONS} SELECT category_id, day, {counts_sql} FROM dated GROUP BY ALL",
        sample_dir,
    )
    actual = rows(
        traffic.approx_category_reach(spark, sample_dir),
        "category_id",
        "action_day",
        "actions",
        "daily_ips",
    )
    expected = {
        key: (count, pytest.approx(ips, rel=0.05, abs=2))
        for key, (count, ips) in exact.items()
    }
    assert {row[:2]: row[2:] for row in actual} == {
        key: expected[key] for key in expected if key[0] is not None
    }


def test_approx_heavy_ips_is_within_error_bounds(spark, sample_dir):
    share_sql = "count(*) / sum(count(*)) OVER (PARTITION BY day)"
    exact = query_exact_values(
        f"{DATED_ACTIONS} SELECT day, ip, {share_sql} FROM dated GROUP BY day, ip",
        sample_dir,
    )
    actual = {row[:2] for row in rows(traffic.approx_heavy_ips(spark, sample_dir))}
    assert (
        {key for key in exact if exact[key][0] > 0.002}
        <= actual
        <= {key for key in exact if exact[key][0] >= 0.001}
    )


def test_approx_category_spread_stream_is_within_tolerance(spark, sample_dir):
    exact = query_exact_values(
        f"WITH {PROFILE_CTE} SELECT ip, w, categories FROM profile WHERE {IS_WINDOW_CLOSED}",
        sample_dir,
    )
    alerts = streams.approx_category_spread_stream(spark, sample_dir)
    actual = {
        row[:2]: row[2:] for row in rows(alerts, "ip", "window_start", "categories")
    }
    assert actual and actual.keys() >= {key for key in exact if exact[key][0] >= 13}
    assert actual == {key: pytest.approx(exact[key], rel=0.15, abs=2) for key in actual}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profile = (
        build_window_profile(read_stored_actions(spark, data_dir))
        .withColumn("ratio", CombinedRule().ratio())
        .toArrow()
    )
    quantiles = rows(approx_threshold_quantiles(spark, data_dir))
    assert len({row[:2] for row in quantiles}) == len(quantiles) == 16
    for metric, permille, estimate in quantiles:
        values = profile[metric].to_numpy()
        assert estimate in values
        assert (values < estimate).sum() <= (permille / 1000 + 0.0005) * len(values) + 1
        assert (values <= estimate).sum() >= (permille / 1000 - 0.0005) * len(
            values
        ) - 1


@pytest.mark.parametrize("limit", [10, 15, 16, 200])
def test_session_category_threshold_check_is_exact(spark, limit):
    at_limit = (
        make_category_views("at", limit - 1)
        + make_actions("at", None, category="")
        + make_actions("at", None, category=None)
    )
    over_limit = (
        make_category_views("over", limit)
        + make_actions("over", None, at=T0 + 300, category="")
        + make_category_views("far over", 5_000)
    )
    rule = CombinedRule(max_actions=10**6, max_categories=limit)
    assert rows(
        find_flagged_sessions(make_actions_df(spark, at_limit + over_limit), rule), "ip"
    ) == [("far over",), ("over",)]
