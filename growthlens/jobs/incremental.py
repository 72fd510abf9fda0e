"""Load the event log incrementally, one delivery at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    to_date,
    trunc,
    xxhash64,
)

from growthlens.functions.numeric import total
from growthlens.operators.reshape import create_local_dataframe
from growthlens.runtime import session_default, temporary_folder
from growthlens.sources.event_store import EventStore
from growthlens.sources.folders import Folder
from growthlens.sources.publishing import read_parquet
from growthlens.sources.table import Table, upsert
from growthlens.sources.warehouse import incremental_table_path

_HISTORY_SCHEMA = "product string, event_date date, new_events long, total_events long, total_users long, delivery string"

# Concurrent writers let a task write up to this many month partitions without sorting its rows first.
_CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "60")


class EventLoader:
    """Incrementally updates a warehouse's date-partitioned events and daily totals as deliveries arrive.

    Each step is labelled with a load ID made up of the delivery name and a content fingerprint.
    An interrupted load resumes where it stopped, an identical replay is a no-op, and a delivery
    that has since grown, such as the current month, appends only its new events.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self._spark = spark
        self._store = EventStore(spark, warehouse)
        self.events = self._store.added
        self.daily_totals = Table(
            spark, incremental_table_path(spark, warehouse, "daily_totals")
        )
        self.restatements = Table(
            spark, incremental_table_path(spark, warehouse, "restatements")
        )
        self._receipts = Folder(
            spark, incremental_table_path(spark, warehouse, "finished")
        )

    def load(self, delivery: str, events: DataFrame) -> None:
        """Append a delivery's new events and recompute totals for their dates. Late events are always accepted."""
        self._finish_latest()
        self._load(f"{delivery}@{events.agg(_fingerprint()).first()[0]}", events)

    def load_by_month(self, events: DataFrame) -> None:
        """Load `events` as one delivery per calendar month of `received_at`, oldest first and undated events last.

        Changed months are detected by scanning only event IDs and arrival times. Those months are then
        read in full in a single pass.
        """
        self._finish_latest()
        month = coalesce(
            trunc(to_date("received_at"), "month").cast("string"), lit("undated")
        )
        load_ids = {
            name: f"{name}@{fingerprint}"
            for name, fingerprint in events.groupBy(month).agg(_fingerprint()).collect()
        }
        pending_months = sorted(
            name
            for name, load_id in load_ids.items()
            if not self._receipts.exists(load_id)
        )
        if not pending_months:
            return
        with temporary_folder(self._spark, "arrivals") as scratch:
            pending_events = events.withColumn("month", month).filter(
                col("month").isin(pending_months)
            )
            with session_default(self._spark, *_CONCURRENT_WRITERS_CONF):
                pending_events.write.partitionBy("month").parquet(f"{scratch}/events")
            for name in pending_months:
                self._load(
                    load_ids[name],
                    read_parquet(
                        self._spark, events.schema, f"{scratch}/events/month={name}"
                    ),
                )

    def history(self) -> DataFrame:
        """Return new event counts and cumulative totals for each product and date affected by each delivery."""
        if not self.restatements.exists:
            return create_local_dataframe(self._spark, [], _HISTORY_SCHEMA)
        restatements = self.restatements.read()
        latest_totals = [
            F.max(name).alias(name) for name in ("total_events", "total_users")
        ]
        grouped = restatements.groupBy("delivery", "product", "event_date")
        return grouped.agg(
            F.sum("new_events").alias("new_events"), *latest_totals
        ).select(*restatements.columns)

    def _load(self, load_id: str, events: DataFrame) -> None:
        if not self._receipts.exists(load_id):
            self._store.add(events, label=load_id)
            self._finish_latest()

    def _finish_latest(self) -> None:
        """Complete any remaining steps for the most recently appended delivery."""
        load_id = self.events.label
        if load_id is None or self._receipts.exists(load_id):
            return
        if self.restatements.label != load_id:
            delivery = lit(load_id.rsplit("@", 1)[0])
            self.restatements.append(
                self._restated_totals().withColumn("delivery", delivery), label=load_id
            )
        totals = self.restatements.last_written().select(
            "product", "event_date", "total_events", "total_users"
        )
        upsert(self.daily_totals, totals, ["product", "event_date"])
        self._receipts.create_text(load_id, "")

    def _restated_totals(self) -> DataFrame:
        """Recompute totals for each product and date affected by the latest append, scanning those dates once."""
        return (
            self._store.around_last_addition()
            .groupBy("product", "event_date")
            .agg(
                count_if("is_new").alias("new_events"),
                count("*").alias("total_events"),
                count_distinct("user_id").alias("total_users"),
            )
            .filter(col("new_events") > 0)
        )


def _fingerprint() -> Column:
    """Return an aggregate expression combining the event count with an order-independent checksum of event IDs."""
    return concat_ws("_", count("*"), total(xxhash64("event_id").cast("decimal(28,0)")))
