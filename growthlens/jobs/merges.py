"""Merge change feeds into stored tables.

Each merge is a single commit, so a failure leaves the table unchanged. Rows store the version of the
change that wrote them, so deliveries can be replayed or arrive out of order. If a store's `path` is a
warehouse, all reports read the merged table until the next full load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from growthlens.operators.preparation import with_user_attributes, with_price
from growthlens.operators.reshape import union_all
from growthlens.runtime import cached
from growthlens.sources import schemas
from growthlens.sources.table import Table
from growthlens.sources.warehouse import Warehouse, incremental_table_path


def latest_per_key(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each `key`, ordered by `version_columns` with nulls lowest.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    value_columns = [column for column in df.columns if column != key]
    latest_row = max_by(struct(*value_columns), struct(*version_columns))
    return df.groupBy(key).agg(latest_row.alias("winner")).select(key, "winner.*")


def merge_changes(
    table: Table,
    changes: DataFrame,
    key: str,
    version_columns: Sequence[str],
    *,
    inherit: Sequence[str] = (),
) -> None:
    """Upsert the latest change for each `key`, unless the stored row has the same or a newer version.

    The version check reads only the key and version columns, and only the affected buckets of a bucketed
    table. For a keyed table, the upserts are appended; otherwise, the partitions that the rows move into
    or out of are rewritten. Replaying a delivery writes nothing.
    Columns in `inherit` are carried over from the row being replaced.
    """
    # The semi-join lets Spark broadcast a small delivery instead of shuffling all of the table's keys.
    stored_versions = (
        table.read_around(changes)
        .join(changes.select(key).distinct(), key, "left_semi")
        .select(
            key,
            *inherit,
            struct(*version_columns).alias("stored_version"),
            table.partition_name().alias("stored_in"),
        )
    )
    upserts = (
        latest_per_key(changes, key, version_columns)
        .join(stored_versions, key, "left")
        .filter(
            col("stored_version").isNull()
            | (struct(*version_columns) > col("stored_version"))
        )
    )
    with cached(upserts):
        partition_names = upserts.select(
            explode(array_compact(array(table.partition_name(), "stored_in")))
        )
        affected_partitions = {row[0] for row in partition_names.distinct().collect()}
        existing = table.read(affected_partitions)
        if affected_partitions and table.key:
            table.append(upserts.select(*existing.columns))
        elif affected_partitions:
            unchanged = existing.join(upserts.select(key), key, "left_anti")
            table.replace(
                union_all([unchanged, upserts]).select(*existing.columns),
                partitions=affected_partitions,
            )


def quarantine(table: Table, df: DataFrame, id_column: str) -> None:
    """Append rows whose ID is not already in the quarantine table. Assumes `df` is deduplicated."""
    table.append(
        df.join(table.read().select(id_column), id_column, "left_anti")
        if table.exists
        else df
    )


class UserStore:
    """Maintains the user table from a change feed of inserts, updates and deletes.

    Deletes are kept as tombstones so that an older change cannot restore a deleted user.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            incremental_table_path(spark, path, "app_users"),
            key=["user_id"],
            bucketed=True,
        )

    def create(self, users: DataFrame) -> None:
        """Initialize the table from a snapshot. Its rows have null versions, so any update supersedes them."""
        metadata_columns = {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("long"),
            "is_deleted": lit(False),
        }
        self.table.replace(users.withColumns(metadata_columns))

    def merge(self, updates: DataFrame) -> None:
        """Upsert the latest update per user by `changed_at`, breaking ties by highest `update_id`."""
        merge_changes(self.table, updates, "user_id", ["changed_at", "update_id"])

    def read(self) -> DataFrame:
        """Return non-deleted users with the timestamp of their last change."""
        return (
            self.table.read()
            .filter(~col("is_deleted"))
            .select(*schemas.USERS.names, "changed_at")
        )


class SessionStore:
    """Maintains the date-partitioned session table from a feed of late and corrected reports."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            incremental_table_path(spark, path, "app_sessions"),
            partition_by="session_date",
        )
        self.quarantine = Table(spark, f"{path}/unknown_user_reports")

    def create(self, sessions: DataFrame) -> None:
        """Initialize the table from a snapshot of sessions, removing duplicates."""
        deduplicated = sessions.select(*schemas.SESSIONS.names).distinct()
        self.table.replace(deduplicated.withColumn("report_id", lit(None).cast("long")))

    def merge(self, reports: DataFrame, users: DataFrame) -> None:
        """Upsert the report with the highest `report_id` per session. Quarantine reports for unknown users."""
        is_known_user = col("product").isNotNull()
        with cached(with_user_attributes(reports, users)) as enriched:
            quarantine(
                self.quarantine,
                enriched.filter(~is_known_user).select(*reports.columns),
                "report_id",
            )
            changes = enriched.filter(is_known_user).select(
                *schemas.SESSIONS.names, "report_id"
            )
            merge_changes(self.table, changes, "session_id", ["report_id"])

    def read(self) -> DataFrame:
        """Return sessions with the ID of the report that last wrote them."""
        return self.table.read()


class SubscriptionStore:
    """Maintains the subscription table from a feed of unpriced billing messages."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            incremental_table_path(spark, path, "subscriptions"),
            key=["subscription_id"],
            bucketed=True,
        )
        self.quarantine = Table(spark, f"{path}/unpriced_messages")

    def create(self, subscriptions: DataFrame) -> None:
        """Initialize the table from a snapshot of subscriptions."""
        metadata_columns = {
            "change_id": lit(None).cast("long"),
            "in_snapshot": lit(True),
        }
        self.table.replace(subscriptions.withColumns(metadata_columns))

    def merge(self, messages: DataFrame, prices: DataFrame) -> None:
        """Upsert the message with the highest `change_id` per subscription. Quarantine messages with no plan price."""
        is_priced = col("revenue_usd").isNotNull()
        with cached(with_price(messages, prices)) as enriched:
            quarantine(
                self.quarantine,
                enriched.filter(~is_priced).select(*messages.columns),
                "change_id",
            )
            changes = enriched.filter(is_priced)
            merge_changes(
                self.table,
                changes,
                "subscription_id",
                ["change_id"],
                inherit=["in_snapshot"],
            )

    def read(self) -> DataFrame:
        """Return subscriptions with an `outcome` of `kept`, `updated` or `inserted` relative to the snapshot."""
        is_unchanged = col("change_id").isNull()
        in_snapshot = col("in_snapshot")
        outcome = (
            when(is_unchanged, "kept")
            .when(in_snapshot, "updated")
            .otherwise("inserted")
        )
        return self.table.read().select(
            *schemas.SUBSCRIPTIONS.names, outcome.alias("outcome")
        )


def merge_feed(
    spark: SparkSession, table_name: str, feed_path: str, warehouse_path: str
) -> DataFrame:
    """Merge the feed at `feed_path` into a warehouse's `users`, `sessions` or `subscriptions` and return the table."""
    feed = Warehouse(spark, feed_path)
    warehouse = Warehouse(spark, warehouse_path)
    if table_name == "users":
        store = UserStore(spark, warehouse_path)
        inputs = [feed.table("user_updates")]
    elif table_name == "sessions":
        store = SessionStore(spark, warehouse_path)
        inputs = [feed.table("session_feed"), warehouse.users]
    elif table_name == "subscriptions":
        store = SubscriptionStore(spark, warehouse_path)
        inputs = [feed.table("plan_changes"), feed.table("plan_prices")]
    else:
        raise ValueError(f"There is no change feed for {table_name!r}.")
    if not store.table.exists:
        store.create(getattr(warehouse, table_name))
    store.merge(*inputs)
    return store.read()
