"""ML jobs: accuracy on held-out users and absence of data leakage."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, datediff, lit, to_date, when

from growthlens.domain import FEATURES
from growthlens.models import clusters, propensity, recommendation, uplift
from growthlens.models.classifier import (
    fit_category_encoder,
    fit_classifier,
    with_score,
)
from growthlens.plans import estimates
from growthlens.plans.sql_fragments import ACTIVE_SESSIONS, DISTINCT_ACTIVE_SESSIONS
from growthlens.sources.publishing import resolve_published_path, read_published
from growthlens.sources.warehouse import Warehouse
from tests.builders import day, session, user, values, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows, connect

# Maps each scoring job to the SQL for its expected users and labels, and its minimum ROC AUC.
SCORING_JOBS = {
    "power_user_early_model": (
        """SELECT user_id, segment = 'power_user' AS is_power_user FROM app_users
           WHERE signup_date BETWEEN '2026-03-01' AND '2026-04-27'""",
        0.75,
    ),
    "churn_risk_model": (
        f"""SELECT user_id, NOT bool_or(activity_date BETWEEN '2026-04-01' AND '2026-04-30') AS churned
            FROM app_users JOIN {ACTIVE_SESSIONS} USING (user_id)
            GROUP BY user_id HAVING bool_or(activity_date BETWEEN '2026-03-04' AND '2026-03-31')""",
        0.8,
    ),
    "upgrade_propensity_model": (
        """SELECT user_id, count(*) FILTER (change_date - signup_date BETWEEN 4 AND 30) > 0 AS upgraded
           FROM app_users LEFT JOIN subscriptions USING (user_id)
           WHERE plan_type = 'free' AND signup_date BETWEEN '2026-02-01' AND '2026-03-31'
           GROUP BY user_id HAVING count(*) FILTER (change_date - signup_date <= 3) = 0""",
        0.68,
    ),
}


@pytest.mark.parametrize("name", SCORING_JOBS)
def test_holdout_scores_meet_min_auc_and_are_calibrated(
    spark, large_source, tmp_path, name
):
    labels_sql, min_auc = SCORING_JOBS[name]
    result = getattr(estimates, name)(spark, large_source, str(tmp_path))
    assert_matches_sql(result.drop("score"), labels_sql, large_source)
    labels, scores = np.array(
        [row[1:] for row in result.dropna().collect()], dtype=float
    ).T
    assert (scores[labels == 1, None] > scores[labels == 0]).mean() >= min_auc
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)
    assert Path(
        resolve_published_path(spark, str(tmp_path)), "model", "metadata"
    ).is_dir()


def assert_same_scores(job_name: str, source: str, original, altered) -> None:
    assert_matches_sql(original.drop("score"), SCORING_JOBS[job_name][0], source)
    assert all(0 <= score <= 1 for score in values(original, "score"))
    assert_same_rows(
        values(original, "user_id", "score"), values(altered, "user_id", "score")
    )


def first_days_only(warehouse: Warehouse):
    with_signup = warehouse.sessions.distinct().join(
        warehouse.users.select("user_id", "signup_date"), "user_id"
    )
    return with_signup.filter(
        datediff(to_date("session_start"), "signup_date").between(0, 3)
    ).drop("signup_date")


def without_outcomes(users, *, since: date):
    flags = {flag: lit(False) for flag in ("activated", "d7_retained", "d30_retained")}
    return users.withColumns(
        {**flags, "segment": when(col("signup_date") < since, col("segment"))}
    )


def test_power_user_scores_ignore_later_sessions_flags_and_own_labels(
    spark, awkward_source, tmp_path
):
    warehouse = Warehouse(spark, awkward_source)
    target = str(tmp_path)
    original = propensity.power_user_early_model(
        warehouse.users, warehouse.sessions, target
    )
    users = without_outcomes(warehouse.users, since=date(2026, 3, 1))
    altered = propensity.power_user_early_model(
        users, first_days_only(warehouse), target
    )
    assert_same_scores("power_user_early_model", awkward_source, original, altered)


def test_upgrade_scores_ignore_later_sessions_and_own_labels(
    spark, awkward_source, tmp_path
):
    warehouse = Warehouse(spark, awkward_source)
    target = str(tmp_path)
    original = propensity.upgrade_propensity_model(
        warehouse.users, warehouse.sessions, warehouse.subscriptions, target
    )
    users = without_outcomes(warehouse.users, since=date(2000, 1, 1))
    subscriptions = warehouse.subscriptions.join(original, "user_id", "anti")
    altered = propensity.upgrade_propensity_model(
        users, first_days_only(warehouse), subscriptions, target
    )
    assert_same_scores("upgrade_propensity_model", awkward_source, original, altered)


def test_churn_scores_ignore_sessions_after_the_cutoff(spark, awkward_source, tmp_path):
    warehouse = Warehouse(spark, awkward_source)
    target = str(tmp_path)
    original = propensity.churn_risk_model(warehouse.users, warehouse.sessions, target)
    pre_cutoff = warehouse.sessions.distinct().filter(
        to_date("session_start") <= date(2026, 3, 31)
    )
    altered = propensity.churn_risk_model(
        without_outcomes(warehouse.users, since=date(2000, 1, 1)), pre_cutoff, target
    )
    assert_same_scores("churn_risk_model", awkward_source, original, altered)


USAGE_SQL = f"""
    SELECT user_id, count(DISTINCT activity_date) AS active_days, avg(greatest(message_count, 0)) AS avg_messages,
           count(feature_name) / count(*) AS feature_share
    FROM {DISTINCT_ACTIVE_SESSIONS} GROUP BY user_id
"""


def test_clustering_features_match_sql_on_edge_cases(spark, awkward_source):
    assert_matches_sql(
        clusters.usage_measures(Warehouse(spark, awkward_source).sessions),
        USAGE_SQL,
        awkward_source,
    )


def test_finds_and_publishes_three_compact_clusters(spark, large_source, tmp_path):
    result = estimates.behaviour_clusters(spark, large_source, str(tmp_path))
    assert_matches_sql(result.drop("cluster_no"), USAGE_SQL, large_source)
    active_days, avg_messages, feature_share, cluster_ids = np.array(
        [row[1:] for row in result.collect()]
    ).T
    points = np.column_stack(
        [np.log(active_days), np.log1p(avg_messages), feature_share]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in (1, 2, 3)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == cluster_ids).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), cluster_ids.astype(int) - 1].sum()
        <= 0.6 * (points**2).sum()
    )
    assert sum(
        values(read_published(spark, str(tmp_path), "profiles"), "user_count")
    ) == len(points)


@pytest.mark.parametrize("message_counts", [[], [1], [1, 1], [1, 1, 5]])
def test_identical_points_share_a_cluster_with_fewer_than_k_distinct_points(
    frames, tmp_path, message_counts
):
    sessions = frames.sessions(
        *[session(str(i), message_count=n) for i, n in enumerate(message_counts)]
    )
    assignments = values(
        clusters.behaviour_clusters(sessions, str(tmp_path)),
        "avg_messages",
        "cluster_no",
    )
    assert len(assignments) == len(message_counts) and len(set(assignments)) == len(
        set(message_counts)
    )
    assert {cluster_id for _, cluster_id in assignments} <= {1, 2, 3}


@pytest.mark.parametrize("tables", ["awkward_source", "large_source"])
def test_recommendations_exclude_used_features_and_meet_min_hit_rate(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    sql = f"""
        SELECT user_id, list(DISTINCT feature_name) FILTER (activity_date - signup_date BETWEEN 0 AND 6) AS early,
               coalesce(list(feature_name) FILTER (activity_date - signup_date > 6), [])
        FROM app_users JOIN {ACTIVE_SESSIONS} USING (user_id) WHERE feature_name IN {FEATURES} AND signup_date >= '2026-02-01'
        GROUP BY user_id HAVING len(early) BETWEEN 1 AND 4
    """
    usage = {
        user_id: (set(early), set(later))
        for user_id, early, later in connect(source).sql(sql).fetchall()
    }
    result = estimates.next_feature_recommendation(spark, source).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(user_id, len(early)) for user_id, (early, _) in usage.items()],
    )
    assert all(
        feature in set(FEATURES) - usage[user_id][0] for user_id, _, feature in result
    )
    hits = [
        feature in usage[user_id][1]
        for user_id, _, feature in result
        if usage[user_id][1] - usage[user_id][0]
    ]
    if tables == "large_source":
        assert len(hits) >= 200 and np.mean(hits) >= 0.65


def test_recommendations_train_on_earlier_users_without_leakage(frames, tmp_path):
    users = frames.users(
        user("earlier"), *[user(user_id, signup_date=day(50)) for user_id in "abc"]
    )
    usage = [("earlier", 0, "memory"), ("earlier", 7, "plugins")]
    usage += [
        (user_id, offset, name)
        for user_id in "abc"
        for offset, name in [(56, "memory"), (57, "file_upload")]
    ]
    sessions = frames.sessions(
        *[
            session(user_id, offset, features_used=name)
            for user_id, offset, name in usage
        ]
    )
    recommendations = recommendation.next_feature_recommendation(
        users, sessions, str(tmp_path)
    )
    assert values(recommendations, "suggested_feature") == ["plugins"] * 3


def test_uplift_is_recovered_for_users_outside_the_experiment(spark, tmp_path):
    rng = np.random.default_rng(0)
    true_uplift = {"ios": 0.2, "web": 0.0, "android": -0.1}
    rows = []
    for i in range(30_000):
        platform = list(true_uplift)[i % 3]
        arm = ["control", "treatment", None][i // 3 % 3]
        activated = bool(
            rng.random() < 0.5 + true_uplift[platform] * (arm == "treatment")
        )
        rows.append(
            user(
                str(i),
                platform=platform,
                ab_variant=arm,
                activated=activated,
                country=str(i % 7),
            )
        )
    users = Warehouse(spark, write_tables(tmp_path, {"app_users": rows})).users
    scores = uplift.ab_uplift_model(users, str(tmp_path / "uplift"))
    assert scores.filter("uplift IS NOT NULL").count() == len(rows)
    held_out = (
        scores.filter("ab_variant IS NULL")
        .join(users, "user_id")
        .groupBy("platform")
        .avg("uplift")
    )
    assert dict(held_out.collect()) == pytest.approx(true_uplift, abs=0.035)


def test_uplift_shrinks_to_average_effect_when_differences_are_noise(frames, tmp_path):
    rows = [
        user(
            f"{country}{arm}{i}",
            country=str(country),
            ab_variant=arm,
            activated=i < conversions,
        )
        for country in range(10)
        for arm, conversions in (
            ("control", 23 - country % 2),
            ("treatment", 27 + country % 2),
        )
        for i in range(50)
    ]
    uplifts = values(
        uplift.ab_uplift_model(frames.users(*rows), str(tmp_path)), "uplift"
    )
    assert max(uplifts) - min(uplifts) < 0.001 and uplifts[0] == pytest.approx(
        0.1, abs=0.015
    )


def test_encoder_assigns_each_category_a_unique_index(frames):
    users = frames.users(
        *[user(str(n), country=str(n), platform=str(n)) for n in range(300)],
        user("blank"),
    )
    encoder = fit_category_encoder(users, ["country", "platform"])
    vectors = values(
        encoder.transform(users.union(frames.users(user("new", country="unseen")))),
        "categories",
    )
    assert sorted(index for vector in vectors for index in vector.indices) == list(
        range(600)
    )


def test_classifier_learns_per_category_effects_at_high_cardinality(spark):
    train_df = spark.range(20_000).selectExpr(
        "string(id % 5000) AS town", "id % 2 = 0 AS stays"
    )
    encoders = [fit_category_encoder(train_df, ["town"])]
    model = fit_classifier(
        train_df, "stays", numeric=[], vectors=["categories"], encoders=encoders
    )
    assert with_score(model, train_df).filter("(score > 0.5) != stays").isEmpty()
