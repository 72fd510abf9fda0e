"""Sketch, bootstrap and model-based estimates. These have no reference SQL; tests check error bounds instead."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthlens import domain
from growthlens.models import (
    bootstrap,
    clusters,
    forecast,
    propensity,
    recommendation,
    retention_odds,
    uplift,
)
from growthlens.operators import sketches
from growthlens.runtime import scratch_folder
from growthlens.sources.publishing import publish_table
from growthlens.sources.warehouse import Warehouse


def approx_active_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish user sketches per product and date, and use them to estimate 1-, 7- and 28-day active users."""
    daily_sketches = sketches.daily_user_sketches(Warehouse(spark, source).events)
    published_df = publish_table(
        daily_sketches,
        target or scratch_folder(spark, "sketches"),
        "daily_user_sketches",
    )
    return sketches.approx_active_users(published_df)


def approx_session_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of session duration and message count per product and segment."""
    warehouse = Warehouse(spark, source)
    return sketches.approx_session_quantiles(warehouse.users, warehouse.sessions)


def approx_heavy_users(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy hitters: shared or automated accounts with a disproportionate share of a product's events."""
    return sketches.approx_heavy_users(Warehouse(spark, source).events)


def approx_feature_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the user overlap between each pair of features, per product."""
    return sketches.approx_feature_overlap(Warehouse(spark, source).sessions)


def ab_bootstrap_interval(spark: SparkSession, source: str) -> DataFrame:
    """Compute bootstrap confidence intervals for the treatment effect on activation, active days and revenue."""
    warehouse = Warehouse(spark, source)
    return bootstrap.ab_bootstrap_interval(
        warehouse.users, warehouse.sessions, warehouse.subscriptions
    )


def engagement_state_forecast(
    spark: SparkSession, source: str, *, as_of: date = domain.REPORT_DATE
) -> DataFrame:
    """Forecast how many existing users will be idle, light, regular or habitual in each of the next 12 weeks."""
    warehouse = Warehouse(spark, source)
    return forecast.engagement_state_forecast(
        warehouse.users, warehouse.sessions, as_of=as_of
    )


def retention_driver_model(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each first-week feature's odds ratio for day-30 retention, adjusted for activity, plan and arm."""
    warehouse = Warehouse(spark, source)
    return retention_odds.retention_driver_model(warehouse.users, warehouse.sessions)


def power_user_early_model(
    spark: SparkSession, source: str, target: str | None = None, **dates: date
) -> DataFrame:
    """Train a model to predict power users by day 3, and score signups from `scored_from` to `as_of`."""
    warehouse = Warehouse(spark, source)
    target = target or scratch_folder(spark, "power_users")
    return propensity.power_user_early_model(
        warehouse.users, warehouse.sessions, target, **dates
    )


def churn_risk_model(
    spark: SparkSession, source: str, target: str | None = None, **dates: date
) -> DataFrame:
    """Train a churn model (30 days without a session) at `training_cutoff`, and score users at `scoring_cutoff`."""
    warehouse = Warehouse(spark, source)
    target = target or scratch_folder(spark, "churn_risk")
    return propensity.churn_risk_model(
        warehouse.users, warehouse.sessions, target, **dates
    )


def upgrade_propensity_model(
    spark: SparkSession, source: str, target: str | None = None, **dates: date
) -> DataFrame:
    """Train a model to predict 30-day paid conversion by day 3, and score signups from `scored_from` to `as_of`."""
    warehouse = Warehouse(spark, source)
    target = target or scratch_folder(spark, "upgrades")
    return propensity.upgrade_propensity_model(
        warehouse.users, warehouse.sessions, warehouse.subscriptions, target, **dates
    )


def behaviour_clusters(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit three behaviour clusters on usage data only, and assign every active user to a cluster."""
    return clusters.behaviour_clusters(
        Warehouse(spark, source).sessions, target or scratch_folder(spark, "clusters")
    )


def next_feature_recommendation(
    spark: SparkSession, source: str, target: str | None = None, **dates: date
) -> DataFrame:
    """Train on earlier users and recommend an unused feature to each user who signed up since `suggested_from`."""
    warehouse = Warehouse(spark, source)
    target = target or scratch_folder(spark, "suggestions")
    return recommendation.next_feature_recommendation(
        warehouse.users, warehouse.sessions, target, **dates
    )


def ab_uplift_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate the treatment uplift in activation probability for each user."""
    return uplift.ab_uplift_model(
        Warehouse(spark, source).users, target or scratch_folder(spark, "uplift")
    )
