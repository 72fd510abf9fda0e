"""End-to-end pipeline for a CSV delivery: ingestion, standard analyses, wide export and upload."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from growthlens.domain import REPORT_DATE
from growthlens.jobs.analyses import run_analyses
from growthlens.jobs.export import export_events, prepare_export_file
from growthlens.jobs.loading import ingest_tables
from growthlens.operators.batching import REQUESTS_PER_SECOND
from growthlens.sources.publishing import is_published
from growthlens.sources.receivers import Receiver, read_envelopes
from growthlens.sources.table import Table
from growthlens.sources.warehouse import Warehouse, incremental_table_path

# Metric columns for the delivery summary, keyed by the analysis that produces them.
_HEADLINE_METRICS = {
    "executive_kpis": ["total_users", "mrr_usd"],
    "onboarding_funnel": ["step_3_first_message"],
    "n_day_retention": ["returned_d7"],
}


def process_delivery(
    spark: SparkSession,
    delivery: str,
    target: str,
    *,
    token: str,
    receiver: Receiver,
    as_of: date = REPORT_DATE,
    requests_per_second: float = REQUESTS_PER_SECOND,
    resend_failed: bool = False,
    **ingest_options: bool | float,
) -> DataFrame:
    """Load, analyse, export and upload the CSV files in `delivery`, and return the upload ledger.

    Tables are written to `<target>/warehouse`, the eighteen analyses to `<target>/reports` and the
    upload state to `<target>/upload`. Invalid records are quarantined before the analyses run.
    `ingest_options` is passed to `ingest_tables`: `allow_missing`, `check_headers`, `multiline`, `max_rejected_share`.

    Each step is idempotent and detects completed work by content. An interrupted run resumes where it
    stopped, an unchanged delivery writes and sends nothing, and a modified delivery reruns every step.
    """
    warehouse_path = f"{target}/warehouse"
    ingest_tables(
        spark,
        delivery,
        warehouse_path,
        enforce_keys=True,
        skip_if_loaded=True,
        **ingest_options,
    )
    run_analyses(
        spark, warehouse_path, f"{target}/reports", run_id="delivery", as_of=as_of
    )
    export_path = incremental_table_path(spark, warehouse_path, "export")
    if not is_published(spark, export_path):
        warehouse = Warehouse(spark, warehouse_path)
        prepare_export_file(warehouse.events, warehouse.users, export_path)
    request_options = {
        "requests_per_second": requests_per_second,
        "resend_failed": resend_failed,
    }
    return export_events(
        spark,
        export_path,
        f"{target}/upload",
        token=token,
        receiver=receiver,
        **request_options,
    )


def delivery_summary(spark: SparkSession, target: str, received_path: str) -> DataFrame:
    """Return headline metrics and sent event and user counts for each product that has users.

    Metrics come from the saved analyses, and counts from the envelopes in `received_path`.
    """
    summary_df, *metric_dfs = (
        Table(spark, f"{target}/reports/{name}").read().select("product", *columns)
        for name, columns in _HEADLINE_METRICS.items()
    )
    sent_by_product = read_envelopes(
        spark, received_path, properties=["product"]
    ).groupBy("product")
    metric_dfs.append(
        sent_by_product.agg(
            count("*").alias("sent_events"),
            count_distinct("distinct_id").alias("sent_users"),
        )
    )
    for metric_df in metric_dfs:
        summary_df = summary_df.join(metric_df, "product", "left")
    return summary_df.fillna(0)
