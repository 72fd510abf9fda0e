"""Data profiling and sanity checks for newly loaded data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    nullif,
    posexplode,
    to_date,
    when,
)

from growthlens.domain import ACTIVE_SESSION
from growthlens.functions.numeric import zero_if_null, total
from growthlens.functions.properties import all_properties
from growthlens.functions.text import column_named
from growthlens.operators.activity import active_sessions
from growthlens.operators.reshape import explode_rows, union_all
from growthlens.operators.skew import repartition_by_key
from growthlens.sources.deliveries import delivered_folder, delivered_name, scan_lines
from growthlens.sources.file_sets import listed_files

# Maps each stored lifecycle flag to its section name prefix in the sanity report.
FLAG_SECTIONS = {"activated": "activation", "d7_retained": "d7", "d30_retained": "d30"}


def table_counts(
    users: DataFrame,
    sessions: DataFrame,
    subscriptions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
) -> DataFrame:
    """Return row counts per group for users, active sessions and subscriptions."""
    tables = {
        "users": users,
        "sessions": active_sessions(sessions),
        "subscriptions": subscriptions,
    }
    return (
        union_all(
            df.select(lit(name).alias("table_name"), *by) for name, df in tables.items()
        )
        .groupBy("table_name", *by)
        .agg(count("*").alias("row_count"))
    )


def flag_rates(
    users: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    flags: Sequence[str] = tuple(FLAG_SECTIONS),
) -> DataFrame:
    """Return the fraction of each flag's non-null values that are true, rounded to three decimals."""
    return users.groupBy(*by).agg(
        *[
            F.round(avg(col(flag).cast("int")), 3).alias(f"{flag}_rate")
            for flag in flags
        ]
    )


def top_event_types(events: DataFrame, *, k: int = 10) -> DataFrame:
    """Return the `k` most frequent event names, breaking ties by name."""
    counts = events.groupBy("event_name").agg(count("*").alias("event_count"))
    return counts.orderBy(desc("event_count"), "event_name").limit(k)


def sanity_report(
    users: DataFrame, sessions: DataFrame, events: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Report post-load row counts, flag rates and top event names as `section`, `item` and `value`."""

    def unpivot_metrics(
        df: DataFrame, item_col: str, *section_metrics: tuple[object, str]
    ) -> DataFrame:
        return df.select(
            explode_rows(
                {
                    "section": section,
                    "item": col(item_col),
                    "value": col(value_col).cast("double"),
                }
                for section, value_col in section_metrics
            )
        )

    variant_rates = flag_rates(
        users.filter(col("ab_variant").isNotNull()),
        by=["ab_variant"],
        flags=["activated"],
    )
    count_section = concat("table_name", lit("_by_product"))
    rate_metrics = [
        (f"{prefix}_by_product", f"{flag}_rate")
        for flag, prefix in FLAG_SECTIONS.items()
    ]
    return union_all(
        [
            unpivot_metrics(
                table_counts(users, sessions, subscriptions),
                "product",
                (count_section, "row_count"),
            ),
            unpivot_metrics(flag_rates(users), "product", *rate_metrics),
            unpivot_metrics(
                variant_rates, "ab_variant", ("activation_by_variant", "activated_rate")
            ),
            unpivot_metrics(
                top_event_types(events),
                "event_name",
                ("top_event_types", "event_count"),
            ),
        ]
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile all columns in one scan: row, null and exact distinct counts, plus total characters for strings."""
    value, frequency = col("value"), col("count")
    cells = posexplode(
        array(*[column_named(name).cast("string") for name in df.columns])
    )
    value_counts = (
        df.select(cells.alias("position", "value")).groupBy("position", "value").count()
    )
    # Placeholder rows keep every column in the profile even when the table is empty.
    placeholders = df.sparkSession.range(0, len(df.columns), 1, 1).select(
        col("id").cast("int").alias("position"), lit(0).alias("count")
    )
    is_string = lit([data_type == "string" for _, data_type in df.dtypes])[
        col("position")
    ]
    return (
        union_all([value_counts, placeholders])
        .groupBy("position")
        .agg(
            lit(df.columns)[col("position")].alias("column_name"),
            F.sum(frequency).alias("row_count"),
            total(when(value.isNull(), frequency)).alias("null_count"),
            count(value).alias("distinct_values"),
            when(is_string, zero_if_null(F.sum(length(value) * frequency))).alias(
                "total_chars"
            ),
        )
        .drop("position")
    )


def row_metrics(df: DataFrame) -> DataFrame:
    """Return each row's contribution to the table's `row_count`, `null_values` and `text_chars`."""
    null_count = sum(column_named(name).isNull().cast("long") for name in df.columns)
    lengths = [
        zero_if_null(length(column_named(name)))
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    char_count = sum(lengths, lit(0).cast("long"))
    return df.select(
        lit(1).alias("row_count"),
        null_count.alias("null_values"),
        char_count.alias("text_chars"),
    )


def warehouse_totals(
    users: DataFrame, sessions: DataFrame, events: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Compute control totals by each core table's own `product` column, deduplicating sessions and events."""
    is_active = col("session_type") == ACTIVE_SESSION
    metrics = {
        "total_users": count("is_user"),
        "d7_users": count_if("d7_retained"),
        "active_sessions": count_if(is_active),
        "total_messages": total(when(is_active, col("message_count"))),
        "event_count": count("event_id"),
        "mrr_usd": total("revenue_usd"),
    }
    dfs = [
        users.select("product", "d7_retained", lit(True).alias("is_user")),
        sessions.select(
            "product", "session_id", "session_type", "message_count"
        ).distinct(),
        events.select("product", "event_id").distinct(),
        subscriptions.select("product", "revenue_usd"),
    ]
    return (
        union_all(dfs)
        .groupBy("product")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )


def property_catalog(events: DataFrame, tracking_plan: DataFrame) -> DataFrame:
    """List observed properties per event name, with counts, first and last seen dates, and whether they are planned.

    Shows which properties are missing from `tracking_plan`, and when a client started or stopped sending a key.
    Duplicate events count once, null values are ignored, and malformed property payloads yield no keys.

    Events are counted and repartitioned by id before their properties are exploded, so each task holds
    the keys of a bounded number of events and the exploded rows are never shuffled.
    """
    repartitioned = repartition_by_key(events, ["event_id"], events.count())
    entries = explode(all_properties(events)).alias("property_key", "value")
    exploded = repartitioned.select(
        "event_id", "event_name", to_date("event_timestamp").alias("day"), entries
    )
    non_null = (
        exploded.filter(col("value").isNotNull())
        .withColumn("is_empty", col("value") == "")
        .drop("value")
    )
    catalog = (
        non_null.distinct()
        .groupBy("event_name", "property_key")
        .agg(
            count("*").alias("event_count"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
            count_if("is_empty").alias("empty_values"),
        )
    )
    planned = tracking_plan.select(
        "event_name", "property_key", lit(True).alias("is_planned")
    ).distinct()
    return catalog.join(planned, ["event_name", "property_key"], "left").fillna(
        False, "is_planned"
    )


def file_inventory(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Scan the text files under `paths` and return each file's size and line count, excluding the header.

    Files with the same name are distinguished by `folder`. Empty files report zero rows and zero bytes.
    """
    path = col("path")
    lines = scan_lines(spark, paths)
    line_counts = (
        lines.groupBy("_metadata.file_path", "_metadata.file_size")
        .count()
        .toDF("path", "size", "count")
    )
    return (
        union_all([line_counts, listed_files(lines)])
        .groupBy(
            delivered_name(path).alias("file_name"),
            delivered_folder(path).alias("folder"),
        )
        .agg(
            zero_if_null(F.sum("count") - 1).alias("data_rows"),
            total("size").alias("size_bytes"),
        )
        .withColumn("size_kb", bround(col("size_bytes") / 1024).cast("long"))
        .select("file_name", "data_rows", "size_bytes", "size_kb", "folder")
    )


def mark_copied_files(files: DataFrame) -> DataFrame:
    """Add `copy_of`: the lowest `file_name` with the same `size_bytes` and `crc32`, or null if it is this file's name.

    This flags duplicate files redelivered under another name, whose records would be loaded twice.
    """
    content_keys = ["size_bytes", "crc32"]
    canonical = files.groupBy(*content_keys).agg(F.min("file_name").alias("first_name"))
    return files.join(canonical, content_keys).select(
        *files.columns, nullif("first_name", "file_name").alias("copy_of")
    )
