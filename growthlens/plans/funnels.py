"""Onboarding and adoption funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators import funnels
from growthlens.plans.sql_fragments import (
    ONBOARDING_STEPS,
    percent,
    percent_of_rows,
    rounded,
)
from growthlens.sources.warehouse import Warehouse

_USER_STEPS = f"""(
    SELECT *,
           user_id IN (SELECT user_id FROM {ONBOARDING_STEPS} WHERE step = 'profile_setup') AS has_profile,
           user_id IN (SELECT user_id FROM {ONBOARDING_STEPS} WHERE step = 'first_message') AS has_message
    FROM app_users
)"""

_STEP_COUNTS = f"""(
    SELECT product, [
        count(*), count(*) FILTER (has_profile), count(*) FILTER (has_message), count(*) FILTER (d7_retained),
        count(*) FILTER (segment = 'power_user' OR d30_retained)
    ] AS n
    FROM {_USER_STEPS} GROUP BY product
)"""


def onboarding_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count users at each of five onboarding steps per product, with step-to-step conversion rates."""
    warehouse = Warehouse(spark, source)
    return funnels.onboarding_funnel(warehouse.users, warehouse.events)


ONBOARDING_FUNNEL_SQL = f"""
SELECT product, n[1] AS step_1_signups, n[2] AS step_2_profile_setup, n[3] AS step_3_first_message,
       n[4] AS step_4_returned, n[5] AS step_5_activated,
       {percent("n[2]", "n[1]", 1)} AS step1_to_2_pct, {percent("n[3]", "n[2]", 1)} AS step2_to_3_pct,
       {percent("n[4]", "n[3]", 1)} AS step3_to_4_pct, {percent("n[5]", "n[4]", 1)} AS step4_to_5_pct,
       {percent("n[5]", "n[1]", 1)} AS overall_conversion_pct
FROM {_STEP_COUNTS}
"""


def funnel_by_variant(spark: SparkSession, source: str) -> DataFrame:
    """Compute the onboarding funnel for each experiment arm."""
    warehouse = Warehouse(spark, source)
    return funnels.funnel_by_variant(warehouse.users, warehouse.events)


FUNNEL_BY_VARIANT_SQL = f"""
SELECT ab_variant, count(*) AS total_users, count(*) FILTER (has_profile) AS reached_profile_setup,
       count(*) FILTER (has_message) AS sent_first_message, count(*) FILTER (u.activated) AS activated,
       {percent_of_rows("has_message", 2)} AS activation_rate_pct,
       {percent_of_rows("u.activated", 2)} AS full_activation_pct
FROM {_USER_STEPS} u GROUP BY ab_variant
"""


def funnel_dropoff(spark: SparkSession, source: str) -> DataFrame:
    """Compute the drop-off rate at each onboarding step and flag the largest per product."""
    return funnels.funnel_dropoff(onboarding_funnel(spark, source))


FUNNEL_DROPOFF_SQL = f"""
WITH steps AS (
    SELECT product, step_no,
           ['signup', 'profile_setup', 'first_message', 'returned', 'activated'][step_no] AS step_name,
           n[step_no] AS user_count, n[step_no - 1] - n[step_no] AS users_lost,
           {percent("n[step_no - 1] - n[step_no]", "n[step_no - 1]")} AS drop_pct
    FROM (SELECT *, unnest(range(1, 6)) AS step_no FROM {_STEP_COUNTS})
)
SELECT *, row_number() OVER (PARTITION BY product ORDER BY drop_pct DESC NULLS LAST, step_no) = 1 AS is_largest_drop
FROM steps
"""


def time_to_activate(spark: SparkSession, source: str) -> DataFrame:
    """Compute minutes from signup to first message per product and experiment arm, with approximate quantiles."""
    warehouse = Warehouse(spark, source)
    return funnels.time_to_activate(warehouse.users, warehouse.events)


# This query computes exact quantiles; the approximate ones match for groups of up to a few thousand users.
TIME_TO_ACTIVATE_SQL = f"""
WITH delays AS (
    SELECT product, ab_variant, date_sub('minute', signup_date::TIMESTAMP, (
        SELECT min(event_timestamp) FROM {ONBOARDING_STEPS} s WHERE s.user_id = u.user_id AND step = 'first_message'
    )) AS delay
    FROM app_users u WHERE activated AND user_id IN (SELECT user_id FROM app_events)
)
SELECT product, ab_variant, count(*) AS activated_users, {rounded("avg(delay)", 1)} AS avg_minutes,
       quantile_disc(delay, 0.5)::DOUBLE AS median_minutes, quantile_disc(delay, 0.75)::DOUBLE AS p75_minutes,
       count(*) FILTER (delay <= 5) AS activated_within_5min, count(*) FILTER (delay <= 10) AS activated_within_10min,
       count(*) FILTER (delay > 30) AS activated_after_30min
FROM delays GROUP BY ALL
"""


def activation_gap(spark: SparkSession, source: str) -> DataFrame:
    """Compute the drop-off between completing an onboarding step and starting a session, per product and channel."""
    warehouse = Warehouse(spark, source)
    return funnels.activation_gap(warehouse.users, warehouse.events)


ACTIVATION_GAP_SQL = f"""
WITH progress AS (
    SELECT product, signup_source,
           EXISTS (FROM app_events WHERE user_id = u.user_id AND event_name = 'onboarding_step_completed') AS stepped,
           EXISTS (FROM app_events WHERE user_id = u.user_id AND event_name = 'session_started') AS started
    FROM app_users u
)
SELECT product, signup_source, count(*) AS signups, count(*) FILTER (stepped) AS onboarded,
       count(*) FILTER (started) AS started_session, count(*) FILTER (stepped AND NOT started) AS stalled,
       {percent("onboarded", "signups")} AS onboarded_pct, {percent("started_session", "signups")} AS started_pct,
       {percent("stalled", "onboarded")} AS stalled_pct
FROM progress GROUP BY product, signup_source
"""


def feature_adoption_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count users who sign up, start a session and use a feature, in chronological order, per product."""
    return funnels.feature_adoption_funnel(Warehouse(spark, source).events)


FEATURE_ADOPTION_FUNNEL_SQL = f"""
WITH created AS (
    SELECT product, user_id, min(event_timestamp) AS reached FROM app_events
    WHERE event_name = 'account_created' AND user_id IS NOT NULL GROUP BY ALL
), started AS (
    SELECT product, user_id, min(event_timestamp) AS reached FROM created c JOIN app_events USING (product, user_id)
    WHERE event_name = 'session_started' AND event_timestamp >= c.reached GROUP BY ALL
), used AS (
    SELECT product, user_id, min(event_timestamp) AS reached FROM started s JOIN app_events USING (product, user_id)
    WHERE event_name = 'feature_used' AND event_timestamp >= s.reached GROUP BY ALL
), counts AS (
    SELECT product, [count(*), count(started.reached), count(used.reached)] AS n, unnest(range(1, 4)) AS step_no
    FROM created LEFT JOIN started USING (product, user_id) LEFT JOIN used USING (product, user_id) GROUP BY product
)
SELECT product, step_no, ['account_created', 'session_started', 'feature_used'][step_no] AS step_name,
       n[step_no] AS user_count, {percent("n[step_no]", "n[1]")} AS pct_of_first,
       {percent("n[step_no]", "n[step_no - 1]")} AS pct_of_previous
FROM counts
"""
