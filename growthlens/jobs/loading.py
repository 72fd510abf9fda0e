"""Ingest and export tables as CSV."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from growthlens.functions.numeric import total
from growthlens.functions.properties import json_object
from growthlens.jobs.inventories import INTACT, UNLISTED, verify_delivery, has_inventory
from growthlens.operators.checksums import checksum
from growthlens.operators.profiling import column_profile, row_metrics
from growthlens.operators.records import (
    accepted_records,
    find_conflicting_ids,
    distinct_records,
    parse_records,
    rejected_lines,
    with_conflicts,
)
from growthlens.operators.reshape import create_local_dataframe, union_all
from growthlens.runtime import (
    cached,
    run_concurrently,
    scratch_folder,
    temporary_folder,
)
from growthlens.sources import schemas
from growthlens.sources.csv_files import (
    read_written_csv,
    verify_round_trip,
    write_csv_with_checksum,
)
from growthlens.sources.deliveries import (
    reading_deliveries,
    table_files,
    table_for_file,
)
from growthlens.sources.folders import Folder
from growthlens.sources.layout import write_core_tables
from growthlens.sources.publishing import (
    materialize,
    resolve_published_path,
    publishing,
    read_parquet,
    read_published,
    table_path,
)
from growthlens.sources.table import Table
from growthlens.sources.warehouse import Warehouse

# Fingerprint file, stored alongside the loaded tables, used to detect a replayed delivery.
_FINGERPRINT = "_delivery.txt"

_REFUSAL_COLUMNS = (
    "delivery",
    "table_name",
    "file_name",
    "reason",
    "header",
    "expected_header",
    "detail",
)


@dataclass(frozen=True)
class SourceTableSpec:
    """A source table's schema, target table name, date column and other columns that must not be null."""

    schema: StructType
    stored_as: str
    dated_by: str
    never_null: Sequence[str]


DELIVERED_TABLES = {
    "events": SourceTableSpec(
        schemas.LOGGED_EVENTS,
        "app_events",
        "event_timestamp",
        ["product", "event_name"],
    ),
    "sessions": SourceTableSpec(
        schemas.SESSIONS,
        "app_sessions",
        "session_date",
        ["user_id", "product", "session_start", "session_type"],
    ),
    "users": SourceTableSpec(
        schemas.USERS, "app_users", "signup_date", ["product", "plan_type"]
    ),
    "subscriptions": SourceTableSpec(
        schemas.SUBSCRIPTIONS,
        "subscriptions",
        "change_date",
        ["user_id", "product", "from_plan", "to_plan"],
    ),
}


class DeliveryRejectedError(ValueError):
    """Raised when a delivery fails validation and nothing is loaded. `files` lists the delivery's files."""

    def __init__(self, message: str, files: DataFrame):
        super().__init__(message)
        self.files = files


def ingest_tables(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    allow_missing: bool = False,
    check_headers: bool = True,
    enforce_keys: bool = False,
    skip_if_loaded: bool = False,
    multiline: bool = False,
    max_rejected_share: float = 1.0,
) -> DataFrame:
    """Load the CSV delivery in `source` into the four core tables of `target` and return reconciliation counts.

    Each file may use LF or CRLF line endings. Malformed lines go to the `rejected_lines` table with their
    file, text and reason, and the `files` table lists the input files. A delivery is a full snapshot:
    all tables are published together, replacing the previous versions and any changes applied to them,
    so reloading is idempotent. The result contains row counts per table, status and date.

    A table with no files raises unless `allow_missing` is set, because loading would empty it. The delivery
    is rejected if a header does not exactly match its table's columns (unless `check_headers` is off), if
    the files differ from its `inventory.csv`, or if a table's share of bad records exceeds
    `max_rejected_share`. The reasons are appended to the `refusals` table of `target`, and nothing else changes.

    Each record is one line, unless `multiline` is set to allow line breaks in quoted fields.

    With `enforce_keys`, identical records are deduplicated. Records missing a required value, and
    conflicting records that share an ID, are quarantined in `set_aside_records` with a reason.
    With `skip_if_loaded`, nothing is written if the records match the last delivery loaded with this option.

    Apart from reading the headers, the delivery is scanned once, plus once more for checksums.
    """
    if not 0 <= max_rejected_share <= 1:
        raise ValueError("max_rejected_share must lie between 0 and 1.")
    files = {name: table_files(spark, source, name) for name in DELIVERED_TABLES}
    missing_tables = [name for name, paths in files.items() if not paths]
    if missing_tables and not allow_missing:
        raise FileNotFoundError(
            f"{source} has no files for {', '.join(missing_tables)}."
        )

    with reading_deliveries(spark) as reader, ExitStack() as stack:
        raw_headers = union_all(
            reader.headers(paths).withColumn("table_name", lit(name))
            for name, paths in files.items()
        )
        headers = materialize(
            raw_headers.hint("rebalance"), scratch_folder(spark, "headers")
        )
        if check_headers:
            _reject_delivery_if_invalid(
                _find_invalid_headers(headers, files.keys() - missing_tables),
                headers,
                source,
                target,
            )
        if has_inventory(spark, source):
            _reject_delivery_if_invalid(
                _find_inventory_mismatches(spark, source), headers, source, target
            )
        parsed = {}
        for name, spec in DELIVERED_TABLES.items():
            paths, n_columns = files[name], len(spec.schema)
            records = (
                reader.spanning_records(paths, headers, n_columns)
                if multiline
                else reader.records(paths, headers)
            )
            parsed[name] = stack.enter_context(
                cached(parse_records(records, spec.schema))
            )
        if max_rejected_share < 1:
            _reject_delivery_if_invalid(
                _find_tables_over_reject_threshold(parsed, max_rejected_share),
                headers,
                source,
                target,
            )
        fingerprint = (
            f"{enforce_keys} {run_concurrently(spark, checksum, parsed.values())}"
            if skip_if_loaded
            else ""
        )
        snapshot = Folder(spark, resolve_published_path(spark, target))
        if not (
            fingerprint
            and snapshot.exists(_FINGERPRINT)
            and snapshot.read_text(_FINGERPRINT) == fingerprint
        ):
            with publishing(spark, target) as folder:
                _write_delivery(parsed, headers, folder, enforce_keys)
                snapshot = Folder(spark, folder)
                snapshot.create_text(_FINGERPRINT, fingerprint)

    return (
        union_all(
            _read_record_statuses(spark, name, snapshot.path)
            for name in DELIVERED_TABLES
        )
        .groupBy("table_name", "status", "record_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("record_id").alias("distinct_ids"),
            count_distinct("user_id").alias("distinct_users"),
        )
    )


def _reject_delivery_if_invalid(
    violations: DataFrame, headers: DataFrame, source: str, target: str
) -> None:
    """If there are any `violations`, append them to the `refusals` table of `target` and raise."""
    if violation := violations.first():
        missing_columns = {
            name: lit(None).cast("string")
            for name in _REFUSAL_COLUMNS
            if name not in violations.columns
        }
        rejections = violations.withColumns(
            missing_columns | {"delivery": lit(source)}
        ).select(*_REFUSAL_COLUMNS)
        Table(violations.sparkSession, f"{target}/refusals").append(rejections)
        raise DeliveryRejectedError(
            f"{violation.file_name or violation.table_name} {violation.detail}.",
            headers,
        )


def _find_invalid_headers(headers: DataFrame, tables: Collection[str]) -> DataFrame:
    """Return files whose header does not match the schema, and any of `tables` whose files are all empty."""
    expected_headers = [
        (name, ",".join(DELIVERED_TABLES[name].schema.names)) for name in tables
    ]
    reason = when(col("header").isNull(), "no_header").otherwise("wrong_header")
    detail = format_string(
        "has the header '%s', expected '%s'",
        coalesce("header", lit("")),
        "expected_header",
    )
    return (
        create_local_dataframe(
            headers.sparkSession,
            expected_headers,
            "table_name string, expected_header string",
        )
        .join(headers, "table_name", "left")
        .filter(~col("header").eqNullSafe(col("expected_header")))
        .withColumns({"reason": reason, "detail": detail})
    )


def _find_inventory_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Return files that do not match the inventory, ignoring unlisted files that belong to no table."""
    reason = col("status")
    table_name = table_for_file(col("file_name"), DELIVERED_TABLES)
    mismatches = verify_delivery(spark, source).filter(
        (reason != INTACT) & ((reason != UNLISTED) | table_name.isNotNull())
    )
    stats_json = json_object("size_bytes", "expected_bytes", "crc32", "expected_crc32")
    detail = format_string("differs from the inventory: %s %s", reason, stats_json)
    return mismatches.withColumns(
        {"table_name": table_name, "reason": reason, "detail": detail}
    )


def _find_tables_over_reject_threshold(
    parsed: Mapping[str, DataFrame], max_share: float
) -> DataFrame:
    """Return tables whose share of rejected records exceeds `max_share`, with the most common rejection reason."""
    reasons = union_all(
        df.select(lit(name).alias("table_name"), "reason")
        for name, df in parsed.items()
    )
    n_rejected = when(col("reason").isNotNull(), col("count"))
    table_stats = (
        reasons.groupBy("table_name", "reason")
        .count()
        .groupBy("table_name")
        .agg(
            total(n_rejected).alias("rejected"),
            F.sum("count").alias("records"),
            F.max(struct(n_rejected, "reason"))["reason"].alias("cause"),
        )
    )
    detail = format_string(
        "has %d bad records among %d, most often for %s", "rejected", "records", "cause"
    )
    violation_columns = {
        "file_name": lit(None).cast("string"),
        "reason": lit("too_many_rejected"),
        "detail": detail,
    }
    return table_stats.filter(col("rejected") / col("records") > max_share).withColumns(
        violation_columns
    )


def _write_delivery(
    parsed: Mapping[str, DataFrame], headers: DataFrame, folder: str, enforce_keys: bool
) -> None:
    spark = headers.sparkSession
    headers.write.parquet(table_path(folder, "files"))
    with temporary_folder(spark, "records") as scratch:

        def clean_table(name: str) -> DataFrame:
            rejected_lines(parsed[name]).write.parquet(
                _quarantine_path(folder, "rejected_lines", name)
            )
            records = accepted_records(parsed[name])
            return (
                _deduplicate_and_validate(records, name, folder, f"{scratch}/{name}")
                if enforce_keys
                else records
            )

        target_names = [DELIVERED_TABLES[name].stored_as for name in parsed]
        write_core_tables(
            dict(zip(target_names, run_concurrently(spark, clean_table, parsed))),
            folder,
        )


def _deduplicate_and_validate(
    records: DataFrame, name: str, folder: str, scratch: str
) -> DataFrame:
    """Return deduplicated records with all required values and a unique ID. Quarantine the rest in `folder`."""
    spec = DELIVERED_TABLES[name]
    columns = spec.schema.names
    # Materialize both sides: Spark's skew join handling applies only if neither comes directly from an aggregate.
    deduplicated = materialize(
        distinct_records(records, [spec.dated_by, *spec.never_null]),
        f"{scratch}/distinct",
    )
    validated = with_conflicts(
        deduplicated,
        materialize(
            find_conflicting_ids(deduplicated, columns[0]), f"{scratch}/contested"
        ),
    )
    invalid = validated.filter(col("reason").isNotNull()).withColumn(
        "record", json_object(*columns)
    )
    invalid.select("record", "copies", "reason").write.parquet(
        _quarantine_path(folder, "set_aside_records", name)
    )
    return validated.filter(col("reason").isNull()).select(*columns)


def _quarantine_path(folder: str, kind: str, name: str) -> str:
    return f"{table_path(folder, kind)}/table_name={name}"


def _read_record_statuses(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Return the status of a table's loaded, rejected and quarantined records, with dates and IDs for loaded ones."""
    spec = DELIVERED_TABLES[name]
    reason_schema = StructType.fromDDL("reason string")
    loaded = read_parquet(
        spark, spec.schema, table_path(folder, spec.stored_as)
    ).select(
        lit("loaded").alias("status"),
        to_date(spec.dated_by).alias("record_date"),
        col(spec.schema.names[0]).alias("record_id"),
        "user_id",
    )
    quarantined = [
        read_parquet(spark, reason_schema, _quarantine_path(folder, kind, name)).select(
            lit(status).alias("status")
        )
        for status, kind in {
            "rejected": "rejected_lines",
            "set_aside": "set_aside_records",
        }.items()
        if Folder(spark, folder).exists(f"{kind}.parquet")
    ]
    return union_all([loaded, *quarantined]).withColumn("table_name", lit(name))


def screen_delivery(
    spark: SparkSession, source: str, target: str, *, allow_missing: bool = False
) -> DataFrame:
    """Run `ingest_tables` and return a per-table report, without raising if the delivery is rejected.

    Each row has the delivery status (`published` or `refused`), the number of the table's input files
    with CRLF line endings, and the stored table's row, null and character counts after the attempt.
    """
    try:
        ingest_tables(spark, source, target, allow_missing=allow_missing)
        status, files = "published", read_published(spark, target, "files")
    except DeliveryRejectedError as error:
        status, files = "refused", error.files
    warehouse = Warehouse(spark, target)
    zero_metrics = [(name, 0, 0, 0) for name in DELIVERED_TABLES]
    metric_dfs = [
        create_local_dataframe(
            spark,
            zero_metrics,
            "table_name string, row_count long, null_values long, text_chars long",
        )
    ]
    for name, spec in DELIVERED_TABLES.items():
        if warehouse.loaded(spec.stored_as) is not None:
            df = warehouse.table(spec.stored_as).select(*spec.schema.names)
            metric_dfs.append(row_metrics(df).withColumn("table_name", lit(name)))
    sums = [
        total(name).alias(name) for name in ("row_count", "null_values", "text_chars")
    ]
    grouped = union_all([*metric_dfs, files.select("table_name", "is_crlf")]).groupBy(
        "table_name"
    )
    return grouped.agg(
        lit(status).alias("status"), count_if("is_crlf").alias("crlf_files"), *sums
    )


def read_event_files(
    spark: SparkSession, paths: Sequence[str], target: str
) -> DataFrame:
    """Parse the event CSV files under `paths` once, publish `events` and `rejected_lines`, and return `events`.

    Columns are matched by position, regardless of header names.
    """
    with reading_deliveries(spark) as reader, publishing(spark, target) as folder:
        headers = materialize(
            reader.headers(paths).hint("rebalance"), table_path(folder, "files")
        )
        with cached(
            parse_records(reader.records(paths, headers), schemas.LOGGED_EVENTS)
        ) as parsed:
            materialize(rejected_lines(parsed), table_path(folder, "rejected_lines"))
            return materialize(accepted_records(parsed), table_path(folder, "events"))


def publish_csv_extract(
    spark: SparkSession, tables: Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Publish each table as a folder of CSV files with headers and return the column profiles.

    Nothing is published until every table passes a round-trip check. Each source table is scanned once,
    because its checksum is computed during the write.
    """
    with publishing(spark, target) as folder:

        def export_table(name: str) -> DataFrame:
            expected_checksum = write_csv_with_checksum(
                tables[name], f"{folder}/{name}"
            )
            reloaded = read_written_csv(spark, f"{folder}/{name}", tables[name].schema)
            verify_round_trip(expected_checksum, reloaded)
            return column_profile(reloaded).select(lit(name).alias("table_name"), "*")

        return union_all(run_concurrently(spark, export_table, tables))
