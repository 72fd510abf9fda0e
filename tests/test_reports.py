"""What holds across reports: their row order, and that they can be grouped by other columns."""

import inspect

import pytest
from pyspark.sql.functions import lit

from growthlens.jobs.analyses import ANALYSES
from growthlens.operators import (
    engagement,
    experiments,
    features,
    funnels,
    kpis,
    retention,
    revenue,
)
from growthlens.runtime import run_concurrently
from growthlens.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows

# The sort keys of each analysis. A minus means descending with nulls last; otherwise nulls come first.
SORT_ORDERS = {
    "onboarding_funnel": ["-overall_conversion_pct"],
    "funnel_by_variant": ["ab_variant"],
    "time_to_activate": ["product", "ab_variant"],
    "n_day_retention": ["-d7_retention_pct"],
    "weekly_cohort_activity": ["product", "cohort_week", "weeks_since_signup"],
    "churn_status": ["product", "churn_status", "-user_count"],
    "dau_mau_ratio": ["product", "activity_date"],
    "ab_secondary_metrics": ["ab_variant"],
    "feature_adoption": ["-feature_adoption_pct"],
    "feature_retention": ["-d30_ret_with_any_feature"],
    "segment_profile": ["product", "-avg_total_messages"],
    "upgrade_timing": ["product", "avg_days_to_upgrade"],
    "mrr_impact": ["-mrr_usd"],
    "lifetime_value": ["-estimated_ltv_usd"],
    "geo_engagement": ["-total_users"],
    "executive_kpis": ["-d7_retention_pct"],
}

CORE_TABLES = ("users", "sessions", "events", "subscriptions")


def required_parameters(operator) -> list[str]:
    parameters = inspect.signature(operator).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


GROUPED_OPERATORS = [
    operator
    for topic in (funnels, retention, engagement, experiments, features, revenue, kpis)
    for name, operator in inspect.getmembers(topic, inspect.isfunction)
    if operator.__module__ == topic.__name__
    and (operator.__kwdefaults__ or {}).get("by")
    and set(required_parameters(operator)) <= set(CORE_TABLES)
]


def test_analyses_come_sorted(spark, awkward_source):
    def sort_key(row, column: str) -> tuple:
        value = row[column.removeprefix("-")]
        if column.startswith("-"):
            return (1, 0) if value is None else (0, -value)
        return (0, 0) if value is None else (1, value)

    def check(name: str) -> None:
        rows = ANALYSES[name](Warehouse(spark, awkward_source)).collect()
        keys = [[sort_key(row, column) for column in SORT_ORDERS[name]] for row in rows]
        assert len(keys) > 1 and keys == sorted(keys), name

    run_concurrently(spark, check, SORT_ORDERS)


def test_a_further_grouping_column_that_is_always_null_changes_no_report(
    spark, awkward_source
):
    data = Warehouse(spark, awkward_source)
    tables = {
        name: getattr(data, name).withColumn("region", lit(None).cast("string"))
        for name in CORE_TABLES
    }

    def check(operator) -> None:
        inputs = [tables[name] for name in required_parameters(operator)]
        regrouped = operator(*inputs, by=[*operator.__kwdefaults__["by"], "region"])
        assert "region" in regrouped.columns, operator.__name__
        assert_same_rows(
            regrouped.drop("region").collect(), operator(*inputs).collect()
        )

    assert len(GROUPED_OPERATORS) > 30
    run_concurrently(spark, check, GROUPED_OPERATORS)


def test_an_unknown_grain_is_refused(frames):
    with pytest.raises(ValueError, match="Unknown grain"):
        kpis.signups_over_time(frames.users(), grains=["fortnight"])
