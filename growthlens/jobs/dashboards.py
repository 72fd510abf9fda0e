"""Dashboard refresh jobs. All tables of a dashboard are published in one atomic update."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from growthlens.operators import features, funnels, kpis, retention
from growthlens.operators.reshape import union_all
from growthlens.sources.publishing import publish_tables
from growthlens.sources.table import Table
from growthlens.sources.warehouse import Warehouse


def refresh_executive_dashboard(users: DataFrame, target: str) -> DataFrame:
    """Publish the six executive dashboard tables, and return their data points as `chart`, `label`, `value`."""
    scorecards = kpis.kpi_scorecards(users)
    charts = {
        "kpi_scorecards": scorecards.unpivot(
            [], scorecards.columns, "scorecard", "user_count"
        ),
        "users_by_product": kpis.users_by_product(users),
        "activation_by_product": kpis.activation_by_product(users),
        "signups_over_time": users.groupBy("signup_date").agg(
            count("*").alias("new_users")
        ),
        "retention_by_segment": kpis.retention_by_segment(users),
        "users_by_country": kpis.users_by_country(users),
    }
    return union_all(
        table.toDF("label", "value").select(
            lit(chart).alias("chart"),
            col("label").cast("string"),
            col("value").cast("double"),
        )
        for chart, table in publish_tables(users.sparkSession, target, charts).items()
    )


def refresh_product_dashboard(events: DataFrame, target: str) -> DataFrame:
    """Publish the three product dashboard tables, and return the data points with at least one user."""
    charts = {
        "feature_adoption_funnel": funnels.feature_adoption_funnel(events),
        "weekly_retention_curve": retention.weekly_retention_curve(events),
        "feature_breakdown": features.feature_breakdown(events),
    }
    published_tables = publish_tables(events.sparkSession, target, charts)

    def select_chart_points(
        chart: str, series: Column, label_column: str, user_count_column: str
    ) -> DataFrame:
        return published_tables[chart].select(
            lit(chart).alias("chart"),
            series.alias("series"),
            col(label_column).cast("string").alias("label"),
            col(user_count_column).alias("user_count"),
        )

    return union_all(
        [
            select_chart_points(
                "feature_adoption_funnel", col("product"), "step_name", "user_count"
            ),
            select_chart_points(
                "weekly_retention_curve", lit("all"), "week_no", "returned_users"
            ),
            select_chart_points(
                "feature_breakdown", col("product"), "feature_name", "user_count"
            ),
        ]
    ).filter(col("user_count") > 0)


def backfill_weekly_kpis(
    spark: SparkSession, source: str, target: str, start_date: date, end_date: date
) -> DataFrame:
    """Backfill executive KPI snapshots for every Monday from `start_date` to `end_date`, inclusive.

    Partitions in the range are recomputed and overwritten in one commit; other partitions are unchanged.
    Returns the full snapshot table.
    """
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    mondays = [day for day in days if day.isoweekday() == 1]
    warehouse = Warehouse(spark, source)
    snapshot_table = Table(spark, target, partition_by="report_date")
    kpi_df = kpis.kpi_snapshots(
        warehouse.users,
        warehouse.sessions,
        warehouse.subscriptions,
        report_dates=mondays,
    )
    snapshot_table.replace(
        kpi_df, partitions=[monday.isoformat() for monday in mondays]
    )
    return snapshot_table.read()
