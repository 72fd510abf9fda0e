"""A/B test analysis for the activation experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators import experiments
from growthlens.plans.sql_fragments import (
    ACTIVE_SESSIONS,
    DISTINCT_ACTIVE_SESSIONS,
    percent,
    percent_of_rows,
    rounded,
)
from growthlens.sources.warehouse import Warehouse

# Aggregate expressions for the sample size and activation rate of the control and treatment arms.
_ARMS = """
    count(*) FILTER (ab_variant = 'control') AS nc, count(*) FILTER (ab_variant = 'treatment') AS nt,
    count(*) FILTER (ab_variant = 'control' AND activated) / nullif(nc, 0) AS pc,
    count(*) FILTER (ab_variant = 'treatment' AND activated) / nullif(nt, 0) AS pt
"""
_POOLED = "((pc * nc + pt * nt) / (nc + nt))"
_Z = f"((pt - pc) / nullif(sqrt({_POOLED} * (1 - {_POOLED}) * (1 / nc + 1 / nt)), 0))"


def ab_z_test(spark: SparkSession, source: str) -> DataFrame:
    """Compare control and treatment activation rates with a pooled two-proportion z-test."""
    return experiments.ab_z_test(Warehouse(spark, source).users)


AB_Z_TEST_SQL = f"""
WITH arms AS (
    SELECT nullif(nc, 0) AS nc, nullif(nt, 0) AS nt, {rounded("pc", 4)} AS pc, {rounded("pt", 4)} AS pt
    FROM (SELECT {_ARMS} FROM app_users)
)
SELECT nc AS n_control, nt AS n_treatment, {rounded("pc * 100", 2)} AS control_activation_pct,
       {rounded("pt * 100", 2)} AS treatment_activation_pct, {rounded("(pt - pc) * 100", 2)} AS absolute_lift_pp,
       {percent("pt - pc", "pc", 2)} AS relative_lift_pct, {rounded(_Z, 3)} AS z_score,
       if(abs({_Z}) > 1.96, 'SIGNIFICANT ✓', 'NOT SIGNIFICANT ✗') AS significance_at_95pct,
       if(abs({_Z}) > 2.576, 'SIGNIFICANT ✓', 'NOT SIGNIFICANT ✗') AS significance_at_99pct
FROM arms
"""


def ab_p_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute the z-score and two-sided p-value from the unrounded activation rates."""
    return experiments.ab_p_value(Warehouse(spark, source).users)


# Integrate the tail beyond |z| numerically so the check is independent of the closed-form formula.
AB_P_VALUE_SQL = f"""
WITH tails AS (
    SELECT *, list_sum([exp(-pow(abs(z) + (i + 0.5) / 5000, 2) / 2) FOR i IN range(50000)]) / 5000 AS area
    FROM (SELECT *, {_Z} AS z FROM (SELECT {_ARMS} FROM app_users))
)
SELECT nc AS n_control, nt AS n_treatment, pc AS control_rate, pt AS treatment_rate, z AS z_score,
       2 * area / sqrt(2 * pi()) AS p_value, coalesce(p_value < 0.05, false) AS is_significant
FROM tails
"""


def ab_power(spark: SparkSession, source: str) -> DataFrame:
    """Compute the sample size per arm needed to detect a 3 pp lift, and the current minimum detectable effect."""
    return experiments.ab_power(Warehouse(spark, source).users)


AB_POWER_SQL = f"""
SELECT nc AS n_control, nt AS n_treatment, pc AS baseline_rate,
       ceil(round(pc * (1 - pc) * 2 * 2.8 * 2.8 / 0.0009, 8))::BIGINT AS required_per_arm,
       280 * sqrt(pc * (1 - pc) * (1 / nc + 1 / nullif(nt, 0))) AS detectable_effect_pp,
       coalesce(least(nc, nt) >= required_per_arm, false) AS is_powered
FROM (SELECT {_ARMS} FROM app_users)
"""


def ab_sample_size_check(spark: SparkSession, source: str) -> DataFrame:
    """Compute each arm's sample size, activation rate and approximate minimum detectable effect."""
    return experiments.ab_sample_size_check(Warehouse(spark, source).users)


AB_SAMPLE_SIZE_CHECK_SQL = f"""
SELECT ab_variant, n AS sample_size, k AS conversions, {percent("k", "n", 2)} AS conversion_rate_pct,
       {rounded("280 * sqrt(k / n * (1 - k / n) / n)", 2)} AS min_detectable_effect_pp
FROM (SELECT ab_variant, count(*) AS n, count(*) FILTER (activated) AS k FROM app_users GROUP BY 1)
"""


def ab_subgroup_effects(spark: SparkSession, source: str) -> DataFrame:
    """Whether the lift and the even split hold in every product, platform, country, channel and segment."""
    return experiments.ab_subgroup_effects(Warehouse(spark, source).users)


AB_SUBGROUP_EFFECTS_SQL = f"""
WITH members AS (
    FROM app_users
    UNPIVOT INCLUDE NULLS (subgroup FOR dimension IN (product, platform, country, signup_source, segment))
    WHERE ab_variant IN ('control', 'treatment')
)
SELECT dimension, subgroup, nc AS n_control, nt AS n_treatment, 100 * (pt - pc) AS lift_pp, {_Z} AS z_score,
       coalesce(abs(z_score) > 1.96, false) AS is_significant, (nt - nc) / sqrt(nc + nt) AS split_z
FROM (SELECT dimension, subgroup, {_ARMS} FROM members GROUP BY 1, 2)
"""


def ab_secondary_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute engagement, retention and conversion per arm, weighted by sessions and subscriptions."""
    warehouse = Warehouse(spark, source)
    return experiments.ab_secondary_metrics(
        warehouse.users, warehouse.sessions, warehouse.subscriptions
    )


AB_SECONDARY_METRICS_SQL = f"""
SELECT ab_variant, count(DISTINCT user_id) AS total_users,
       {rounded("avg(duration_seconds) / 60", 1)} AS avg_session_minutes,
       {rounded("avg(message_count)", 1)} AS avg_messages_per_session,
       {percent("count(*) FILTER (d7_retained)", "total_users", 1)} AS d7_retention_pct,
       {percent("count(*) FILTER (d30_retained)", "total_users", 1)} AS d30_retention_pct,
       {percent("count(subscription_id)", "total_users", 2)} AS pro_conversion_pct
FROM app_users LEFT JOIN {ACTIVE_SESSIONS} USING (user_id) LEFT JOIN subscriptions USING (user_id) GROUP BY ab_variant
"""


def ab_guardrails(spark: SparkSession, source: str) -> DataFrame:
    """Compute guardrail metrics for engagement, retention and conversion, counting each user and session once."""
    warehouse = Warehouse(spark, source)
    return experiments.ab_guardrails(
        warehouse.users, warehouse.sessions, warehouse.subscriptions
    )


AB_GUARDRAILS_SQL = f"""
WITH usage AS (
    SELECT ab_variant AS arm, count(session_id) AS session_count, avg(duration_seconds) / 60 AS avg_session_minutes,
           avg(message_count) AS avg_messages_per_session
    FROM app_users LEFT JOIN {DISTINCT_ACTIVE_SESSIONS} USING (user_id) GROUP BY 1
)
SELECT ab_variant, count(*) AS total_users, session_count, avg_session_minutes, avg_messages_per_session,
       {percent_of_rows("d7_retained")} AS d7_retention_pct, {percent_of_rows("d30_retained")} AS d30_retention_pct,
       {percent_of_rows("user_id IN (SELECT user_id FROM subscriptions)")} AS paid_conversion_pct
FROM app_users JOIN usage ON ab_variant IS NOT DISTINCT FROM arm GROUP BY 1, 3, 4, 5
"""
