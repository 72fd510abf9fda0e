"""Ingest CSV deliveries and publish tables as CSV."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from growthlens.jobs import loading
from growthlens.jobs.delivery import delivery_summary, process_delivery
from growthlens.operators import profiling, records
from growthlens.plans.dashboards import EXECUTIVE_KPIS_SQL
from growthlens.plans.export import FLATTEN_EVENTS_SQL, PLACEHOLDER_TOKEN
from growthlens.plans.funnels import ONBOARDING_FUNNEL_SQL
from growthlens.plans.retention import N_DAY_RETENTION_SQL
from growthlens.plans.sql_fragments import DELIVERED_RECORDS, matches_type
from growthlens.runtime import scratch_folder, temporary_folder
from growthlens.sources import schemas
from growthlens.sources.deliveries import delivered_name, unpack_delivery
from growthlens.sources.file_checksums import file_checksums
from growthlens.sources.file_sets import FileSet
from growthlens.sources.publishing import materialize
from growthlens.sources.receivers import folder_receiver
from growthlens.sources.warehouse import CORE_TABLES, Warehouse


@contextmanager
def _temporary_delivery_folder(lines: DataFrame) -> Iterator[str]:
    with temporary_folder(lines.sparkSession, "delivery") as folder:
        unpack_delivery(lines, folder)
        yield folder


def _is_valid_record_sql(field_count: int, **positions_by_type: list[int]) -> str:
    type_checks = [
        f"(fields[{n}] IS NULL OR {matches_type(f'fields[{n}]', dtype)})"
        for dtype, positions in positions_by_type.items()
        for n in positions
    ]
    return f"(len(fields) = {field_count} AND fields[1] IS NOT NULL AND {' AND '.join(type_checks)})"


def load_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the delivery in `upload_lines` into typed tables, quarantining invalid lines."""
    with _temporary_delivery_folder(
        Warehouse(spark, source).table("upload_lines")
    ) as delivery_path:
        if target:
            return loading.ingest_tables(spark, delivery_path, target)
        # A trial load into a new folder cannot overwrite data, so skip the missing-table and header checks.
        scratch_path = scratch_folder(spark, "warehouse")
        return loading.ingest_tables(
            spark, delivery_path, scratch_path, allow_missing=True, check_headers=False
        )


LOAD_WAREHOUSE_SQL = f"""
WITH checked AS (
    SELECT table_name, CASE WHEN CASE table_name
        WHEN 'users' THEN {_is_valid_record_sql(12, DATE=[3], BOOLEAN=[10, 11, 12])}
        WHEN 'sessions' THEN {_is_valid_record_sql(10, DATE=[4], TIMESTAMP=[5], BIGINT=[6, 7, 10])}
        WHEN 'events' THEN {_is_valid_record_sql(7, TIMESTAMP=[5])}
        WHEN 'subscriptions' THEN {_is_valid_record_sql(8, DATE=[6, 8], BIGINT=[7])}
    END THEN fields END AS good
    FROM {DELIVERED_RECORDS} WHERE table_name IN ('users', 'sessions', 'events', 'subscriptions')
)
SELECT table_name, if(good IS NULL, 'rejected', 'loaded') AS status,
       good[MAP {{'users': 3, 'sessions': 4, 'events': 5, 'subscriptions': 6}}[table_name]]::DATE AS record_date,
       count(*) AS row_count, count(DISTINCT good[1]) AS distinct_ids,
       count(DISTINCT good[if(table_name = 'users', 1, 2)]) AS distinct_users
FROM checked GROUP BY 1, 2, 3
"""


def delivery_to_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    token: str = PLACEHOLDER_TOKEN,
) -> DataFrame:
    """Load the delivery in `upload_lines`, save the standard reports, and upload its events to a drop folder."""
    target = target or scratch_folder(spark, "processed_delivery")
    received_path = f"{target}/received"
    upload_options = {
        "receiver": folder_receiver(spark, received_path, keep_repeats=True),
        "requests_per_second": math.inf,
    }
    with _temporary_delivery_folder(
        Warehouse(spark, source).table("upload_lines")
    ) as delivery_path:
        process_delivery(
            spark,
            delivery_path,
            target,
            token=token,
            allow_missing=True,
            check_headers=False,
            **upload_options,
        )
    return delivery_summary(spark, target, received_path)


def _valid_records_cte(name: str) -> str:
    """Build a CTE of a delivered table's valid, deduplicated records, excluding IDs with conflicting records."""
    table = loading.DELIVERED_TABLES[name]
    dtypes = {
        n: field.dataType.simpleString().removesuffix("_ntz").upper()
        for n, field in enumerate(table.schema, 1)
    }
    positions_by_type = {
        dtype: [n for n in dtypes if dtypes[n] == dtype]
        for dtype in dtypes.values()
        if dtype != "STRING"
    }
    columns = [
        f"try_cast(fields[{n}] AS {dtypes[n]}) AS {column}"
        for n, column in enumerate(table.schema.names, 1)
    ]
    return f"""{table.stored_as} AS MATERIALIZED (
    SELECT * FROM (
        SELECT DISTINCT {", ".join(columns)}
        FROM {DELIVERED_RECORDS} WHERE table_name = '{name}' AND {_is_valid_record_sql(len(columns), **positions_by_type)}
    ) WHERE {" AND ".join(f"{column} IS NOT NULL" for column in (table.dated_by, *table.never_null))}
    QUALIFY count(*) OVER (PARTITION BY {table.schema.names[0]}) = 1
)"""


DELIVERY_TO_REPORTS_SQL = f"""
WITH {", ".join(map(_valid_records_cte, loading.DELIVERED_TABLES))}
SELECT product, total_users, mrr_usd, step_3_first_message, coalesce(returned_d7, 0) AS returned_d7,
       coalesce(sent_events, 0) AS sent_events, coalesce(sent_users, 0) AS sent_users
FROM ({EXECUTIVE_KPIS_SQL})
LEFT JOIN ({ONBOARDING_FUNNEL_SQL}) USING (product)
LEFT JOIN ({N_DAY_RETENTION_SQL}) USING (product)
LEFT JOIN (
    SELECT product, count(*) AS sent_events, count(DISTINCT user_id) AS sent_users
    FROM ({FLATTEN_EVENTS_SQL}) GROUP BY product
) USING (product)
"""


def read_event_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Read valid records from the delivered event files, preserving raw properties and quarantining invalid lines."""
    with _temporary_delivery_folder(
        Warehouse(spark, source)
        .table("upload_lines")
        .filter(col("table_name") == "events")
    ) as delivery_path:
        return loading.read_event_files(
            spark, [delivery_path], target or scratch_folder(spark, "event_files")
        )


READ_EVENT_FILES_SQL = f"""
SELECT fields[1] AS event_id, fields[2] AS user_id, fields[3] AS product, fields[4] AS event_name,
       fields[5]::TIMESTAMP AS event_timestamp, fields[6] AS session_id, fields[7] AS properties
FROM {DELIVERED_RECORDS} WHERE table_name = 'events' AND {_is_valid_record_sql(7, TIMESTAMP=[5])}
"""


def detect_csv_schema(spark: SparkSession, source: str) -> DataFrame:
    """Infer column types from all values in the delivered files, and count type mismatches."""
    return records.detect_csv_schema(Warehouse(spark, source).table("upload_lines"))


DETECT_CSV_SCHEMA_SQL = f"""
WITH headers AS (
    SELECT table_name, string_split(arg_min(line_text, file_name), ',') AS names
    FROM upload_lines WHERE line_no = 1 GROUP BY 1
), tallies AS (
    SELECT table_name, column_no, count(*) AS n,
           CASE WHEN value IS NULL THEN 0 WHEN {matches_type("value", "BOOLEAN")} THEN 1 WHEN {matches_type("value", "BIGINT")} THEN 2
                WHEN {matches_type("value", "DOUBLE")} THEN 3 WHEN {matches_type("value", "DATE")} THEN 4
                WHEN {matches_type("value", "TIMESTAMP")} THEN 5 ELSE 6 END AS kind
    FROM (
        SELECT table_name, unnest(fields) AS value, generate_subscripts(fields, 1) AS column_no
        FROM {DELIVERED_RECORDS} JOIN headers USING (table_name) WHERE len(fields) = len(names)
    ) GROUP BY ALL
)
SELECT table_name, column_no, column_name,
       ['boolean', 'bigint', 'double', 'date', 'timestamp', 'string'][
           coalesce(first(kind ORDER BY n DESC, kind DESC) FILTER (kind > 0), 6)
       ] AS detected_type,
       coalesce(max(n) FILTER (kind > 0), 0) AS fitting_values,
       coalesce(sum(n) FILTER (kind > 0), 0)::BIGINT - fitting_values AS other_values,
       coalesce(max(n) FILTER (kind = 0), 0) AS empty_values
FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no FROM headers)
LEFT JOIN tallies USING (table_name, column_no) GROUP BY 1, 2, 3
"""


def file_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count and size of every delivered file."""
    with _temporary_delivery_folder(
        Warehouse(spark, source)
        .table("upload_lines")
        .withColumn("table_name", lit("any"))
    ) as delivery_path:
        inventory = profiling.file_inventory(spark, [delivery_path]).drop("folder")
        return materialize(inventory, scratch_folder(spark, "inventory"))


FILE_INVENTORY_SQL = """
SELECT file_name, sum(len(string_split(line_text, chr(10))))::BIGINT - 1 AS data_rows,
       sum(strlen(line_text) + 1)::BIGINT AS size_bytes, round_even(size_bytes / 1024, 0)::BIGINT AS size_kb
FROM upload_lines GROUP BY file_name
"""


def delivery_checksums(spark: SparkSession, source: str) -> DataFrame:
    """Compute each delivered file's size and CRC-32 to compare with the sender's, and map duplicates to originals."""
    with _temporary_delivery_folder(
        Warehouse(spark, source)
        .table("upload_lines")
        .withColumn("table_name", lit("any"))
    ) as delivery_path:
        checksums = file_checksums(FileSet(spark, [delivery_path])).select(
            delivered_name(col("path")), "size", "crc32"
        )
        files = materialize(
            checksums.toDF("file_name", "size_bytes", "crc32"),
            scratch_folder(spark, "checksums"),
        )
    return profiling.mark_copied_files(files)


def publish_csv_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the four core tables as CSV files with headers, then read them back and profile every column."""
    warehouse = Warehouse(spark, source)
    tables = {name: warehouse.table(name) for name in CORE_TABLES}
    return loading.publish_csv_extract(
        spark, tables, target or scratch_folder(spark, "extract")
    )


def _csv_column_profile_sql(table: str, column: str, type_name: str) -> str:
    round_trip_exprs = {
        "string": f"nullif({column}, '')",
        "timestamp_ntz": f"date_trunc('second', {column})",
    }
    value_expr = round_trip_exprs.get(type_name, column)
    total_chars_expr = (
        f"coalesce(sum(length({column})), 0)" if type_name == "string" else "NULL"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({value_expr}) AS null_count, count(DISTINCT {value_expr}) AS distinct_values,
           {total_chars_expr}::BIGINT AS total_chars
    FROM {table}"""


PUBLISH_CSV_EXTRACT_SQL = " UNION ALL ".join(
    _csv_column_profile_sql(table, field.name, field.dataType.simpleString())
    for table, schema in {**CORE_TABLES, "app_events": schemas.EVENTS}.items()
    for field in schema
)
