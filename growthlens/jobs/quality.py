"""Data quality jobs that persist failing rows for investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size, when

from growthlens.functions.numeric import total
from growthlens.operators.quality import integrity_audits
from growthlens.operators.reshape import union_all
from growthlens.operators.tracking import summarize_findings, tracking_findings
from growthlens.sources.publishing import publish_table, publishing, table_path


def validate_tracking_plan(
    events: DataFrame, tracking_plan: DataFrame, target: str
) -> DataFrame:
    """Classify distinct events as clean or quarantined, and return counts of the findings.

    Both sets are written in a single pass, as the `verdict=clean` and `verdict=quarantined`
    partitions of the published table `checked_events`.
    """
    spark = events.sparkSession
    checked_df = tracking_findings(events, tracking_plan).withColumn(
        "verdict", when(size("findings") == 0, "clean").otherwise("quarantined")
    )
    with publishing(spark, target) as folder:
        path = table_path(folder, "checked_events")
        checked_df.write.partitionBy("verdict").parquet(path)
    return summarize_findings(
        spark.read.schema(checked_df.schema.toNullable()).parquet(path)
    )


def audit_table_integrity(
    users: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    subscriptions: DataFrame,
    target: str,
) -> DataFrame:
    """Publish the ids that fail an integrity check as `failed_rows`, and count checked and failed rows per check."""
    audits = integrity_audits(users, sessions, events, subscriptions)
    failures_df = union_all(
        audit.failures().withColumn("table_name", lit(name))
        for name, audit in audits.items()
    )
    coverage_dfs = [
        audit.coverage().withColumn("table_name", lit(name))
        for name, audit in audits.items()
    ]
    return (
        union_all([*coverage_dfs, publish_table(failures_df, target, "failed_rows")])
        .groupBy("table_name", "check_name")
        .agg(
            total("checked_rows").alias("checked_rows"),
            total("failed_rows").alias("failed_rows"),
        )
    )
