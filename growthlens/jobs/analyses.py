"""Registry and runner for the eighteen standard analyses."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from growthlens.domain import REPORT_DATE
from growthlens.operators import (
    engagement,
    experiments,
    features,
    funnels,
    kpis,
    retention,
    revenue,
)
from growthlens.operators.reshape import create_local_dataframe, union_all
from growthlens.runtime import run_concurrently
from growthlens.sources.table import Table
from growthlens.sources.warehouse import Warehouse

# Insertion order determines each analysis's `query_no`.
ANALYSES: dict[str, Callable[[Warehouse], DataFrame]] = {
    "onboarding_funnel": lambda warehouse: funnels.onboarding_funnel(
        warehouse.users, warehouse.events
    ),
    "funnel_by_variant": lambda warehouse: funnels.funnel_by_variant(
        warehouse.users, warehouse.events
    ),
    "time_to_activate": lambda warehouse: funnels.time_to_activate(
        warehouse.users, warehouse.events
    ),
    "n_day_retention": lambda warehouse: retention.n_day_retention(
        warehouse.users, warehouse.sessions
    ),
    "weekly_cohort_activity": lambda warehouse: retention.weekly_cohort_activity(
        warehouse.users, warehouse.sessions
    ),
    "churn_status": lambda warehouse: retention.churn_status(
        warehouse.users, warehouse.sessions, as_of=warehouse.as_of
    ),
    "dau_mau_ratio": lambda warehouse: engagement.dau_mau_ratio(warehouse.sessions),
    "ab_z_test": lambda warehouse: experiments.ab_z_test(warehouse.users),
    "ab_secondary_metrics": lambda warehouse: experiments.ab_secondary_metrics(
        warehouse.users, warehouse.sessions, warehouse.subscriptions
    ),
    "ab_sample_size_check": lambda warehouse: experiments.ab_sample_size_check(
        warehouse.users
    ),
    "feature_adoption": lambda warehouse: features.feature_adoption(warehouse.sessions),
    "feature_retention": lambda warehouse: features.feature_retention(
        warehouse.users, warehouse.sessions
    ),
    "segment_profile": lambda warehouse: features.segment_profile(
        warehouse.users, warehouse.sessions
    ),
    "upgrade_timing": lambda warehouse: revenue.upgrade_timing(
        warehouse.users, warehouse.subscriptions
    ),
    "mrr_impact": lambda warehouse: revenue.mrr_impact(
        warehouse.users, warehouse.subscriptions
    ),
    "lifetime_value": lambda warehouse: revenue.lifetime_value(
        warehouse.users, warehouse.subscriptions
    ),
    "geo_engagement": lambda warehouse: kpis.geo_engagement(
        warehouse.users, warehouse.subscriptions
    ),
    "executive_kpis": lambda warehouse: kpis.executive_kpis(
        warehouse.users, warehouse.sessions, warehouse.subscriptions
    ),
}


def run_analyses(
    spark: SparkSession,
    source: str,
    target: str,
    names: Sequence[str] | None = None,
    *,
    run_id: str,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Save the named analyses (all by default) as tables at `<target>/<name>`, and return a summary.

    Analyses already saved with the same arguments and input files are skipped, so rerunning an
    interrupted job resumes it. Changing `run_id`, `as_of`, `source` or the data recomputes every result.
    """
    names = list(dict.fromkeys(names or ANALYSES))
    unknown_names = [name for name in names if name not in ANALYSES]
    if unknown_names:
        raise ValueError(
            f"Unknown analysis {', '.join(unknown_names)}; choose from {', '.join(ANALYSES)}."
        )
    warehouse = Warehouse(spark, source, as_of)
    warehouse.check()
    label = f"{run_id}, as of {as_of}, from {source} at version {warehouse.version()}"

    def save_analysis(name: str) -> DataFrame:
        table = Table(spark, f"{target}/{name}")
        if table.label != label:
            table.replace(ANALYSES[name](warehouse), label=label)
        return table.read()

    return _summarize_results(
        spark,
        dict(zip(names, run_concurrently(spark, save_analysis, names), strict=True)),
    )


def _summarize_results(
    spark: SparkSession, results: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the query number, row count and column count of each result, including empty ones."""
    metadata_rows = [
        (name, list(ANALYSES).index(name) + 1, len(df.columns))
        for name, df in results.items()
    ]
    row_marker_dfs = [
        df.select(lit(name).alias("analysis"), lit(True).alias("is_row"))
        for name, df in results.items()
    ]
    return (
        union_all(
            [
                *row_marker_dfs,
                create_local_dataframe(
                    spark,
                    metadata_rows,
                    "analysis string, query_no long, column_count long",
                ),
            ]
        )
        .groupBy("analysis")
        .agg(
            F.max("query_no").alias("query_no"),
            count("is_row").alias("row_count"),
            F.max("column_count").alias("column_count"),
        )
        .select("query_no", "analysis", "row_count", "column_count")
        .orderBy("query_no")
    )
