"""Physical layout of the core tables, which does work once at load time instead of in every report.

- Accounts and sessions are bucketed identically by `user_id`, so aggregating sessions by account
  and joining the two requires no shuffle.
- Each bucket is read by one task. To avoid skew, the sessions of hot accounts are stored in a
  separate partition and scanned by as many tasks as needed.
- Sessions and events are partitioned by date, and events are sorted by name within each date.
- Event properties are parsed into a variant column, whose common keys are shredded into Parquet columns.

Other readers can treat the files as plain Parquet.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, to_date, xxhash64
from pyspark.sql.types import BooleanType, StructField, StructType, VariantType

from growthlens.functions.properties import PARSED_PROPERTIES, parsed_properties
from growthlens.operators.skew import IS_HOT_ACCOUNT, estimate_frequent_keys
from growthlens.runtime import run_concurrently, session_default
from growthlens.sources.folders import Folder
from growthlens.sources.publishing import (
    DRIVER_LISTING_CONF,
    read_parquet,
    parallel_writes,
    table_path,
)

# Minimum and maximum target rows per bucket. Within these bounds, aim for one bucket per core.
BUCKET_ROWS = (50_000, 8_000_000)

_LAYOUT_FILE = "_layout.json"
# Maps each bucketed table to its partition columns.
_BUCKETED_TABLES = {"app_users": [], "app_sessions": ["session_date", IS_HOT_ACCOUNT]}
_MANAGE_PARTITIONS_CONF = "spark.sql.hive.manageFilesourcePartitions"


@dataclass(frozen=True)
class Layout:
    """The layout of one load: its number of `buckets` and up to 1,000 hot account hashes (`crowded_accounts`)."""

    buckets: int
    crowded_accounts: Sequence[int]

    @classmethod
    def of(cls, folder: Folder) -> Layout | None:
        """Load the layout of the tables in `folder`, or return None if `write_core_tables` did not write them."""
        return (
            cls(**json.loads(folder.read_text(_LAYOUT_FILE)))
            if folder.exists(_LAYOUT_FILE)
            else None
        )

    @classmethod
    def plan(
        cls, users_df: DataFrame, sessions_df: DataFrame, bucket_rows: int | None = None
    ) -> Layout:
        """Choose the bucket count and detect hot accounts that exceed one bucket, in a pass over the user IDs."""
        counts, n_rows = estimate_frequent_keys(
            users_df.select("user_id").union(sessions_df.select("user_id")), ["user_id"]
        )
        min_rows, max_rows = BUCKET_ROWS
        bucket_rows = bucket_rows or min(
            max_rows,
            max(
                min_rows, n_rows / users_df.sparkSession.sparkContext.defaultParallelism
            ),
        )
        hot_accounts = sorted(
            account for account, count in counts.items() if count > bucket_rows
        )
        return cls(max(1, math.ceil(n_rows / bucket_rows)), hot_accounts)

    def write(self, name: str, rows: DataFrame, path: str) -> None:
        """Write the core table `name` to a new directory."""
        if name in _BUCKETED_TABLES:
            self._write_buckets(rows, path, _BUCKETED_TABLES[name])
        elif name == "app_events":
            dated_df = rows.drop(PARSED_PROPERTIES).withColumn(
                "event_date", to_date("event_timestamp")
            )
            sorted_df = dated_df.hint("rebalance", "event_date").sortWithinPartitions(
                "event_date", "event_name"
            )
            sorted_df.withColumn(PARSED_PROPERTIES, parsed_properties()).write.parquet(
                path, partitionBy="event_date"
            )
        else:
            rows.write.parquet(path)

    def read(
        self, spark: SparkSession, name: str, path: str, schema: StructType
    ) -> DataFrame:
        """Read the table `name` with the columns in `schema`, plus those that this layout adds for reports."""
        if name == "app_users":
            return self._read_buckets(spark, path, schema, _BUCKETED_TABLES[name])
        if name == "app_sessions":
            schema_with_flag = StructType(
                [*schema, StructField(IS_HOT_ACCOUNT, BooleanType())]
            )
            bucketed_df = self._read_buckets(
                spark, path, schema_with_flag, _BUCKETED_TABLES[name]
            )
            if not self.crowded_accounts:
                return bucketed_df.drop(IS_HOT_ACCOUNT)
            # Literal flags let the optimizer prune one side of the union when a query filters on the flag.
            hot_df = (
                read_parquet(spark, schema_with_flag, path)
                .filter(IS_HOT_ACCOUNT)
                .withColumn(IS_HOT_ACCOUNT, lit(True))
            )
            return (
                bucketed_df.filter(~col(IS_HOT_ACCOUNT))
                .withColumn(IS_HOT_ACCOUNT, lit(False))
                .unionByName(hot_df)
            )
        if name == "app_events":
            schema = StructType(
                [*schema, StructField(PARSED_PROPERTIES, VariantType())]
            )
        return read_parquet(spark, schema, path)

    def _write_buckets(
        self, rows: DataFrame, path: str, partition_cols: list[str]
    ) -> None:
        if IS_HOT_ACCOUNT in partition_cols:
            rows = rows.withColumn(
                IS_HOT_ACCOUNT, xxhash64("user_id").isin(list(self.crowded_accounts))
            )
        # Match Spark's bucketing hash, so each bucket is written by as few tasks as its size allows.
        bucketed_df = rows.withColumn(
            "bucket", pmod(F.hash("user_id"), lit(self.buckets))
        )
        writer = (
            bucketed_df.hint("rebalance", *partition_cols, "bucket")
            .drop("bucket")
            .write.bucketBy(self.buckets, "user_id")
        )
        spark = rows.sparkSession
        with _temporary_external_table(spark) as table:
            writer.saveAsTable(
                table,
                "parquet",
                partitionBy=partition_cols or None,
                path=_absolute_path(spark, path),
            )

    def _read_buckets(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_cols: list[str],
    ) -> DataFrame:
        with _temporary_external_table(spark) as table, session_default(
            spark, *DRIVER_LISTING_CONF
        ):
            if partition_cols and spark.conf.get(_MANAGE_PARTITIONS_CONF) == "true":
                return read_parquet(spark, schema, path)
            spark.sql(
                f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
                + (
                    f"PARTITIONED BY ({', '.join(partition_cols)}) "
                    if partition_cols
                    else ""
                )
                + f"CLUSTERED BY (user_id) INTO {self.buckets} BUCKETS LOCATION :path",
                {"path": _absolute_path(spark, path)},
            )
            return spark.table(table)


def write_core_tables(
    tables: Mapping[str, DataFrame], folder: str, *, bucket_rows: int | None = None
) -> None:
    """Write the four core `tables` to `folder`, targeting `bucket_rows` rows per bucket if specified."""
    spark = tables["app_users"].sparkSession
    layout = Layout.plan(tables["app_users"], tables["app_sessions"], bucket_rows)
    with parallel_writes(spark):
        run_concurrently(
            spark,
            lambda name: layout.write(name, tables[name], table_path(folder, name)),
            tables,
        )
    Folder(spark, folder).create_text(_LAYOUT_FILE, json.dumps(asdict(layout)))


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit. Its data files are kept.

    Spark reads bucket metadata only from a catalog. Once resolved, a DataFrame no longer needs the catalog entry.
    """
    name = f"growthlens_{uuid.uuid4().hex}"
    with session_default(spark, _MANAGE_PARTITIONS_CONF, "false"):
        try:
            yield name
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def _absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify `path`, since the catalog would resolve a relative location against its own directory."""
    return Folder(spark, path).full_path()
