"""Tests that compare sketches, bootstrap intervals and forecasts with exact computations."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from growthlens.domain import FEATURES
from growthlens.models.bootstrap import ab_bootstrap_interval
from growthlens.models.retention_odds import retention_driver_model
from growthlens.operators import sketches
from growthlens.plans import estimates
from growthlens.plans.sql_fragments import ACTIVE_SESSIONS, DISTINCT_ACTIVE_SESSIONS
from growthlens.runtime import session_override
from tests.builders import user
from tests.comparison import assert_same_rows, connect


@pytest.fixture(params=["awkward_source", "large_source"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_sql_rows(source: str, sql: str) -> list[tuple]:
    with connect(source) as conn:
        return conn.sql(sql).fetchall()


def test_active_user_estimates_are_within_five_percent(spark, source):
    sql = "SELECT product, event_timestamp::DATE, list(user_id) FROM app_events WHERE user_id NOT NULL GROUP BY ALL"
    daily_users = {
        (product, day): set(ids) for product, day, ids in fetch_sql_rows(source, sql)
    }
    result = estimates.approx_active_users(spark, source).collect()
    assert sorted(row[:2] for row in result) == sorted(daily_users)
    for product, day, *approx_counts in result:
        for window_days, estimate in zip((1, 7, 28), approx_counts, strict=True):
            exact = len(
                set().union(
                    *[
                        daily_users.get((product, day - timedelta(lag)), ())
                        for lag in range(window_days)
                    ]
                )
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_session_quantiles_are_observed_values_within_half_a_percentile(spark, source):
    sql = f"""
        SELECT u.product, segment, measure, list_sort(list(value))
        FROM (UNPIVOT {DISTINCT_ACTIVE_SESSIONS} ON duration_seconds, message_count INTO NAME measure VALUE value)
        JOIN app_users u USING (user_id) GROUP BY ALL
    """
    groups = {row[:3]: row[3] for row in fetch_sql_rows(source, sql)}
    result = estimates.approx_session_quantiles(spark, source).collect()
    assert_same_rows(
        [row[:4] for row in result],
        [(*key, len(sorted_values)) for key, sorted_values in groups.items()],
    )
    for row in result:
        sorted_values = groups[row[:3]]
        for per_mille, estimate in zip((500, 900, 990), row[4:], strict=True):
            low, high = (
                sorted_values[
                    math.ceil((per_mille + rank_error) * len(sorted_values) / 1_000) - 1
                ]
                for rank_error in (-5, 5)
            )
            assert low <= estimate <= high and estimate in sorted_values


def assert_heavy_users(result_df, exact_counts: dict[tuple[str, str], int]) -> None:
    product_totals = Counter()
    for (product, _), count in exact_counts.items():
        product_totals[product] += count
    heavy_users = {row[:2]: row for row in result_df.collect()}
    assert heavy_users.keys() >= {
        key
        for key, count in exact_counts.items()
        if count > 0.01 * product_totals[key[0]]
    }
    for key, row in heavy_users.items():
        assert row.product_events == product_totals[row.product]
        assert (
            abs(row.estimated_events - exact_counts[key])
            <= 0.005 * row.product_events
            <= exact_counts[key]
        )


def test_all_heavy_users_are_detected_and_light_users_excluded(spark, source):
    counts = fetch_sql_rows(
        source,
        "SELECT product, user_id, count(*) FROM app_events WHERE user_id NOT NULL GROUP BY ALL",
    )
    assert_heavy_users(
        estimates.approx_heavy_users(spark, source), {row[:2]: row[2] for row in counts}
    )


def test_heavy_users_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    user_id = (
        when(bucket < 101, "just heavy")
        .when(bucket < 150, "just light")
        .otherwise(col("id").cast("string"))
    )
    events_df = spark.range(0, 1_000_000, 1, 16).select(
        lit("p").alias("product"), user_id.alias("user_id")
    )
    (row,) = sketches.approx_heavy_users(events_df).collect()
    assert row.user_id == "just heavy" and abs(row.estimated_events - 10_100) <= 2_500


def test_feature_overlap_error_is_within_five_percent_of_union_size(spark, source):
    feature_users = defaultdict(set)
    for product, feature, user_id in fetch_sql_rows(
        source, f"SELECT product, feature_name, user_id FROM {ACTIVE_SESSIONS}"
    ):
        feature_users[product, feature].add(user_id)
    products = {product for product, _ in feature_users}
    result = estimates.approx_feature_overlap(spark, source).collect()
    pairs = [
        (product, *pair)
        for product in products
        for pair in combinations(sorted(FEATURES), 2)
    ]
    assert sorted(row[:3] for row in result) == sorted(pairs)
    for product, feature_a, feature_b, union_size, intersection_size in result:
        a = feature_users[product, feature_a]
        b = feature_users[product, feature_b]
        assert max(
            abs(union_size - len(a | b)), abs(intersection_size - len(a & b))
        ) <= max(0.05 * len(a | b), 2)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "'p' AS product",
        "string(id % 400000) AS user_id",
        "if(id < 300000, 'memory', 'plugins') AS features_used",
        "'active' AS session_type",
        "TIMESTAMP_NTZ '2026-01-04' AS session_start",
        "TIMESTAMP_NTZ '2026-01-04' AS event_timestamp",
    )
    overlap = sketches.approx_feature_overlap(
        df, features=["memory", "plugins"]
    ).first()
    assert overlap[3:] == pytest.approx((400_000, 200_000), abs=20_000)
    daily_sketches_df = sketches.daily_user_sketches(df)
    assert len(daily_sketches_df.first().users) < 17_000
    assert sketches.approx_active_users(
        daily_sketches_df
    ).first().mau_28d == pytest.approx(400_000, rel=0.05)


PER_USER_METRICS = f"""
    SELECT ab_variant = 'treatment', (activated IS TRUE)::INT,
           (SELECT count(DISTINCT activity_date) FROM {ACTIVE_SESSIONS} WHERE user_id = u.user_id),
           (SELECT coalesce(sum(revenue_usd), 0) FROM subscriptions WHERE user_id = u.user_id)
    FROM app_users u WHERE ab_variant IN ('control', 'treatment')
"""


def test_bootstrap_means_are_exact_and_interval_is_close_to_normal_approximation(
    spark, source
):
    metrics = np.array(fetch_sql_rows(source, PER_USER_METRICS), dtype=float)
    control = metrics[metrics[:, 0] == 0, 1:]
    treatment = metrics[metrics[:, 0] == 1, 1:]
    std_errors = np.sqrt(
        sum(arm.var(axis=0, ddof=1) / len(arm) for arm in (control, treatment))
    )
    result = estimates.ab_bootstrap_interval(spark, source).collect()
    assert [row.metric for row in result] == ["activated", "active_days", "revenue_usd"]
    for row, control_mean, treatment_mean, std_error in zip(
        result, control.mean(axis=0), treatment.mean(axis=0), std_errors, strict=True
    ):
        assert row[1:4] == pytest.approx(
            (control_mean, treatment_mean, treatment_mean - control_mean)
        )
        assert row.ci_low < row.difference < row.ci_high
        if min(len(control), len(treatment)) >= 400:
            normal_ci = (
                row.difference - 1.96 * std_error,
                row.difference + 1.96 * std_error,
            )
            assert row[4:] == pytest.approx(normal_ci, abs=0.5 * std_error)


def test_bootstrap_is_independent_of_partitioning(spark, awkward_source):
    expected = estimates.ab_bootstrap_interval(spark, awkward_source).collect()
    with session_override(spark, "spark.sql.adaptive.enabled", "false"):
        assert (
            estimates.ab_bootstrap_interval(spark, awkward_source).collect() == expected
        )


def test_bootstrap_interval_is_null_for_single_arm(frames):
    result_df = ab_bootstrap_interval(
        frames.users(user("a")), frames.sessions(), frames.subscriptions()
    )
    assert result_df.first() == ("activated", 1.0, None, None, None, None)


def test_forecast_matches_reference_weekly_markov_chain(spark, source):
    active_user_days = set(
        fetch_sql_rows(source, f"SELECT user_id, activity_date FROM {ACTIVE_SESSIONS}")
    )
    transition_counts = defaultdict(lambda: np.zeros((4, 4)))
    current_state_counts = defaultdict(lambda: np.zeros(4))
    for user_id, product, signup_date in fetch_sql_rows(
        source, "SELECT user_id, product, signup_date FROM app_users"
    ):
        week_start, weekly_states = (
            signup_date - timedelta(signup_date.isoweekday() % 7),
            [],
        )
        while week_start <= date(2026, 4, 19):
            active_days = sum(
                (user_id, week_start + timedelta(offset)) in active_user_days
                for offset in range(7)
            )
            weekly_states.append(min((active_days + 1) // 2, 3))
            week_start += timedelta(7)
        for transition in pairwise(weekly_states):
            transition_counts[product][transition] += 1
        if weekly_states:
            current_state_counts[product][weekly_states[-1]] += 1

    expected = []
    for product, state_vector in current_state_counts.items():
        counts = transition_counts[product] + np.diag(
            transition_counts[product].sum(axis=1) == 0
        )
        for week in range(13):
            forecast = state_vector @ np.linalg.matrix_power(
                counts / counts.sum(axis=1, keepdims=True), week
            )
            states = zip(
                ("idle", "light", "regular", "habit"), forecast.tolist(), strict=True
            )
            expected += [(product, week, *state) for state in states]
    assert_same_rows(
        estimates.engagement_state_forecast(spark, source).collect(), expected
    )


def test_penalised_loss_gradient_is_zero_at_fitted_odds_ratios(spark, source):
    feature_flags_sql = ", ".join(
        f"count(*) FILTER (feature_name = '{feature}') > 0" for feature in FEATURES
    )
    sql = f"""
        SELECT d30_retained, 1, count(DISTINCT activity_date), plan_type <> 'free',
               ab_variant IS NOT DISTINCT FROM 'treatment', {feature_flags_sql}
        FROM app_users u LEFT JOIN {ACTIVE_SESSIONS} s ON s.user_id = u.user_id AND activity_date - signup_date BETWEEN 0 AND 6
        WHERE activated AND d30_retained NOT NULL GROUP BY u.user_id, d30_retained, plan_type, ab_variant
    """
    training_data = np.array(fetch_sql_rows(source, sql), dtype=float)
    labels = training_data[:, 0]
    design_matrix = training_data[:, 1:]
    result = estimates.retention_driver_model(spark, source).collect()
    assert [row.term for row in result] == [
        "intercept",
        "active_days",
        "paid_plan",
        "treatment",
        *FEATURES,
    ]
    assert {row.user_count for row in result} == {len(training_data)}
    weights = np.log([row.odds_ratio for row in result])
    gradient = (
        design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ weights)) - labels)
        + np.r_[0, weights[1:]]
    )
    assert np.abs(gradient).max() < 1e-4


def test_retention_model_is_empty_with_single_label_class(frames):
    assert retention_driver_model(
        frames.users(user("a", d30_retained=True), user("b")), frames.sessions()
    ).isEmpty()
