"""Access to the input tables by name.

A source is a folder with one `<name>.parquet` per table, or the target of a load. Merges and event
loads store their incremental tables next to the base tables, so the next full load supersedes both.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from growthlens.domain import REPORT_DATE
from growthlens.functions.properties import PARSED_PROPERTIES, parsed_properties
from growthlens.operators.reshape import create_local_dataframe
from growthlens.operators.skew import IS_HOT_ACCOUNT
from growthlens.sources import schemas
from growthlens.sources.file_sets import FileSet
from growthlens.sources.folders import Folder
from growthlens.sources.layout import Layout
from growthlens.sources.publishing import (
    COMMITS_DIR,
    resolve_published_path,
    table_path,
)
from growthlens.sources.table import Table

# Schemas that the analyses require of the four core tables.
CORE_TABLES = {
    "app_users": schemas.USERS,
    "app_sessions": schemas.SESSIONS,
    "app_events": schemas.LOGGED_EVENTS,
    "subscriptions": schemas.SUBSCRIPTIONS,
}

_TABLE_SCHEMAS = {
    **CORE_TABLES,
    "app_events": schemas.EVENTS,
    "user_updates": schemas.USER_UPDATES,
    "session_feed": schemas.SESSION_FEED,
    "plan_changes": schemas.PLAN_CHANGES,
    "plan_prices": schemas.PLAN_PRICES,
    "tracking_plan": schemas.TRACKING_PLAN,
    "upload_lines": schemas.UPLOAD_LINES,
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def load_table(
    spark: SparkSession, name: str, source: str, *, ids: Collection[str] | None = None
) -> DataFrame:
    """Scan a table in `source`, or look up the rows of a core table whose first column is in `ids`.

    Lookups use bucket pruning for loaded accounts and for merged accounts and subscriptions.
    """
    return Warehouse(spark, source).table(name, ids)


def incremental_table_path(spark: SparkSession, warehouse: str, name: str) -> str:
    """Return the path that stores changes to table `name` until the next full load of `warehouse`."""
    return f"{resolve_published_path(spark, warehouse)}/{name}"


@dataclass
class Warehouse:
    """The lazily opened tables under `source`, with data complete through `as_of`."""

    spark: SparkSession
    source: str
    as_of: date = REPORT_DATE

    def table(self, name: str, ids: Collection[str] | None = None) -> DataFrame:
        """Read the declared columns of table `name`, or all if none are declared. For `ids`, see `load_table`."""
        schema = _TABLE_SCHEMAS.get(name)
        df = self._open(name, schema, ids)
        df = df.select(*schema.names) if schema and df.columns != schema.names else df
        return df if ids is None else df.filter(col(df.columns[0]).isin(list(ids)))

    @cached_property
    def users(self) -> DataFrame:
        """One row per account."""
        return self.table("app_users")

    @cached_property
    def sessions(self) -> DataFrame:
        """One row per session; rows sharing a `session_id` are duplicates. A load may have flagged hot accounts."""
        return self._for_reports("app_sessions", IS_HOT_ACCOUNT)

    @cached_property
    def events(self) -> DataFrame:
        """The event log; rows sharing an `event_id` are duplicates. A load also provides pre-parsed properties."""
        return self._for_reports("app_events", PARSED_PROPERTIES)

    @cached_property
    def subscriptions(self) -> DataFrame:
        """One row per change to a paid plan."""
        return self.table("subscriptions")

    def check(self) -> None:
        """Raise `SchemaMismatch` unless the files of the core tables have the declared columns and types."""
        errors = []
        for name, schema in CORE_TABLES.items():
            stored_types = dict(self._open(name).dtypes)
            for field in schema:
                expected = field.dataType.simpleString()
                actual = stored_types.get(field.name, "missing")
                if actual != expected:
                    errors.append(
                        f"{name}.{field.name} is {actual}, expected {expected}"
                    )
        if errors:
            raise SchemaMismatch("; ".join(errors))

    def register_views(self) -> None:
        """Register the core tables as the temp views users, sessions, events and subscriptions."""
        for name in CORE_TABLES:
            self.table(name).createOrReplaceTempView(name.removeprefix("app_"))

    def version(self) -> str:
        """Return a fingerprint that changes whenever a core table file is added, removed or rewritten."""
        names = [
            name
            for table in CORE_TABLES
            for name in (f"{table}.parquet", table)
            if self._snapshot.exists(name)
        ]
        return str(
            FileSet(
                self.spark, [f"{self._snapshot.path}/{name}" for name in names]
            ).summary.version
        )

    def loaded(self, name: str) -> DataFrame | None:
        """Read table `name` as loaded, without incremental changes, or return None if it was never loaded."""
        return (
            self._scan(name, _TABLE_SCHEMAS.get(name))
            if self._snapshot.exists(f"{name}.parquet")
            else None
        )

    def _for_reports(self, name: str, precomputed_col: str) -> DataFrame:
        """Read the declared columns, plus `precomputed_col` to speed up reports if the load's layout includes it."""
        df = self._open(name, _TABLE_SCHEMAS[name])
        columns = [*_TABLE_SCHEMAS[name].names, *({precomputed_col} & set(df.columns))]
        return df if df.columns == columns else df.select(*columns)

    def _open(
        self,
        name: str,
        schema: StructType | None = None,
        ids: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current rows. Merged tables are self-contained; incremental events are unioned with loaded ones."""
        if not self._snapshot.exists(f"{name}/{COMMITS_DIR}"):
            return self._scan(name, schema)
        table = Table(self.spark, f"{self._snapshot.path}/{name}")
        if table.buckets and ids is not None:
            df = table.read_around(
                create_local_dataframe(self.spark, [(id_,) for id_ in ids], schema[:1])
            )
        else:
            df = table.read()
        if name == "app_events" and self._snapshot.exists(f"{name}.parquet"):
            incremental_df = (
                df.withColumn(PARSED_PROPERTIES, parsed_properties())
                if self._layout
                else df
            )
            return self._scan(name, schema).unionByName(
                incremental_df, allowMissingColumns=True
            )
        return df.filter(~col("is_deleted")) if "is_deleted" in df.columns else df

    def _scan(self, name: str, schema: StructType | None) -> DataFrame:
        """Scan a base table. Passing `schema` avoids an inference job; a loaded table may have no files to infer from."""
        path = table_path(self._snapshot.path, name)
        if name in CORE_TABLES and self._layout:
            return self._layout.read(self.spark, name, path, _TABLE_SCHEMAS[name])
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            path
        )

    @cached_property
    def _layout(self) -> Layout | None:
        return Layout.of(self._snapshot)

    @cached_property
    def _snapshot(self) -> Folder:
        """The snapshot folder, resolved once so that all tables come from the same load."""
        return Folder(self.spark, resolve_published_path(self.spark, self.source))
