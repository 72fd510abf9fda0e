"""Warehouse refresh jobs: full snapshot loads and incremental updates from new events and change feeds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from growthlens.functions.dates import day_start
from growthlens.functions.numeric import is_true
from growthlens.jobs.merges import merge_feed
from growthlens.operators.profiling import warehouse_totals
from growthlens.runtime import run_concurrently
from growthlens.sources.event_store import EventStore
from growthlens.sources.layout import write_core_tables
from growthlens.sources.publishing import publishing
from growthlens.sources.table import Table
from growthlens.sources.warehouse import CORE_TABLES, Warehouse


def load_snapshot(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    warehouse: str,
    *,
    bucket_rows: int | None = None,
) -> None:
    """Publish the four core `tables` as one snapshot, superseding all earlier loads, merges and appends."""
    with publishing(spark, warehouse) as folder:
        write_core_tables(tables, folder, bucket_rows=bucket_rows)


def apply_changes(
    spark: SparkSession, events: DataFrame, feeds: str, warehouse: str, *, label: str
) -> None:
    """Append `events` to the warehouse and merge the three change feeds from the `feeds` directory.

    Session reports are matched against the accounts as they were before these changes.
    """

    def merge_sequentially(*tables: str) -> None:
        for table in tables:
            merge_feed(spark, table, feeds, warehouse)

    steps = [
        lambda: EventStore(spark, warehouse).add(events, label=label),
        lambda: merge_sequentially("sessions", "users"),
        lambda: merge_sequentially("subscriptions"),
    ]
    run_concurrently(spark, lambda step: step(), steps)


def refresh_warehouse(
    spark: SparkSession, source: str, feeds: str, warehouse: str, *, cutoff: date
) -> DataFrame:
    """Run a full refresh cycle and return the warehouse totals visible to reports after each stage.

    The stages are `loaded` (the `source` tables, excluding events received since `cutoff`), `updated`
    (those events and the `feeds` applied) and `reloaded` (a full reload). Totals are written to the `totals` table.
    """
    source_warehouse = Warehouse(spark, source)
    totals_table = Table(spark, f"{warehouse}/totals")
    tables = {name: source_warehouse.table(name) for name in CORE_TABLES}
    before_cutoff = is_true(col("received_at") < day_start(lit(cutoff)))

    def compute_totals(stage: str) -> DataFrame:
        current = Warehouse(spark, warehouse)
        totals_df = warehouse_totals(
            current.users, current.sessions, current.events, current.subscriptions
        )
        return totals_df.select(lit(stage).alias("stage"), "*")

    load_snapshot(
        spark,
        tables | {"app_events": tables["app_events"].filter(before_cutoff)},
        warehouse,
    )
    totals_table.replace(compute_totals("loaded"))
    apply_changes(
        spark,
        tables["app_events"].filter(~before_cutoff),
        feeds,
        warehouse,
        label=f"since {cutoff}",
    )
    totals_table.append(compute_totals("updated"))
    load_snapshot(spark, tables, warehouse)
    totals_table.append(compute_totals("reloaded"))
    return totals_table.read()
