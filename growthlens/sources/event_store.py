"""Incremental event ingestion between full warehouse loads."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from growthlens.functions.properties import PARSED_PROPERTIES
from growthlens.sources.table import Table, insert_if_absent
from growthlens.sources.warehouse import Warehouse, incremental_table_path


class EventStore:
    """Stores events `added` since the last full load, partitioned by date. Reports read both sets as one log."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.added = Table(
            spark,
            incremental_table_path(spark, warehouse, "app_events"),
            partition_by="event_date",
        )
        self._loaded = Warehouse(spark, warehouse).loaded("app_events")

    def add(self, events_df: DataFrame, *, label: str) -> None:
        """Deduplicate events and insert those not already loaded or added. Repeating the latest `label` is a no-op."""
        dated_df = events_df.drop(PARSED_PROPERTIES).withColumn(
            "event_date", to_date("event_timestamp")
        )
        insert_if_absent(
            self.added, dated_df, ["event_id"], label=label, also_in=self._loaded_on
        )

    def around_last_addition(self) -> DataFrame:
        """Return the distinct events in the partitions the latest `add` wrote to, flagging its inserts as `is_new`."""
        added_df = self.added.around_last_write().select(
            "event_id", "user_id", "product", "event_date", "is_new"
        )
        loaded_df = self._loaded_on(self.added.last_partitions)
        if loaded_df is None:
            return added_df
        return added_df.union(
            loaded_df.withColumn("is_new", lit(False))
            .select(*added_df.columns)
            .distinct()
        )

    def _loaded_on(self, dates: Collection[str]) -> DataFrame | None:
        if self._loaded is None:
            return None
        event_date = (
            col("event_date")
            if "event_date" in self._loaded.columns
            else to_date("event_timestamp")
        )
        return self._loaded.withColumn("event_date", event_date).filter(
            col("event_date").cast("string").isin(list(dates))
        )
