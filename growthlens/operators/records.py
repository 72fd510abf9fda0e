"""From CSV lines to typed records, and from CSV lines to a schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from growthlens.functions.csv_text import (
    VALUE_PATTERNS,
    has_valid_quoting,
    split_fields,
    strict_cast,
    unquote,
)
from growthlens.functions.numeric import zero_if_null, total
from growthlens.operators.reshape import with_column_no_pushdown

# What `detect_csv_schema` calls each type, in the order in which a value is tried against them.
KIND_BY_TYPE_NAME = {
    **{name: name.removesuffix("_ntz") for name in VALUE_PATTERNS},
    "string": "string",
}


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Check each `line_text` against `schema`, whose first column is the id.

    Returns the typed columns and the first `reason` to reject the line. Only rejected lines keep
    their `file_name` and `line_text`.
    """
    line, fields = col("line_text"), col("fields")
    texts = {field.name: col(f"text_of_{field.name}") for field in schema}
    checks = [
        (line == "", "blank_line"),
        (~has_valid_quoting(line, fields), "broken_quoting"),
        (size(fields) != len(schema), "wrong_field_count"),
        (texts[schema.names[0]].isNull(), f"missing_{schema.names[0]}"),
        *[
            (text.isNotNull() & col(name).isNull(), f"invalid_{name}")
            for name, text in texts.items()
        ],
    ]
    typed = (
        with_column_no_pushdown(lines, "fields", split_fields(line))
        .withColumns(
            {
                f"text_of_{name}": unquote(get(fields, index))
                for index, name in enumerate(schema.names)
            }
        )
        .withColumns(
            {
                field.name: strict_cast(
                    texts[field.name], field.dataType.simpleString()
                )
                for field in schema
            }
        )
    )
    reason = coalesce(*[when(failed, name) for failed, name in checks])
    evidence = [
        when(col("reason").isNotNull(), col(name)).alias(name)
        for name in ("file_name", "line_text")
    ]
    return with_column_no_pushdown(typed, "reason", reason).select(
        *schema.names, "reason", *evidence
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """The typed columns of the good records among those of `parse_records`."""
    return parsed.filter(col("reason").isNull()).drop(
        "file_name", "reason", "line_text"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The file, text and reason of the bad records among those of `parse_records`."""
    return parsed.filter(col("reason").isNotNull()).select(
        "file_name", "line_text", "reason"
    )


def distinct_records(records: DataFrame, required: Sequence[str]) -> DataFrame:
    """Each distinct record with its `copies`, and a `reason` to set it aside if it lacks a `required` value."""
    reason = coalesce(
        *[when(col(name).isNull(), f"missing_{name}") for name in required]
    )
    return (
        records.groupBy(*records.columns)
        .agg(count("*").alias("copies"))
        .withColumn("reason", reason)
    )


def find_conflicting_ids(distinct: DataFrame, id_column: str) -> DataFrame:
    """The ids that differing records share, among the `distinct_records` that are not set aside already."""
    versions = distinct.filter(col("reason").isNull()).groupBy(id_column).count()
    return versions.filter(col("count") > 1).select(
        id_column, lit(f"conflicting_{id_column}").alias("conflict")
    )


def with_conflicts(distinct: DataFrame, contested: DataFrame) -> DataFrame:
    """Give every record of the `contested_ids` a `reason`, since nothing says which of them is right."""
    judged = distinct.join(contested, contested.columns[0], "left")
    return judged.withColumn("reason", coalesce("reason", "conflict")).drop("conflict")


def detect_csv_schema(lines: DataFrame) -> DataFrame:
    """The most frequent type in each column of each delivered table, going by all of its values.

    `lines` has `table_name`, `file_name`, `line_no` and `line_text`. Column names come from the
    header of a table's first file. Values are tallied per record width first, and only then is the
    width of the header picked out, so the lines themselves are never joined or shuffled.
    """
    line = col("line_text")
    kinds = list(KIND_BY_TYPE_NAME.values())
    names = split(F.min(struct("file_name", "line_text"))["line_text"], ",")
    columns = (
        lines.filter(col("line_no") == 1)
        .groupBy("table_name")
        .agg(names.alias("names"))
        .select(
            "table_name",
            size("names").alias("width"),
            posexplode("names").alias("position", "column_name"),
        )
    )

    value = col("value")
    column = ["table_name", "width", "position"]
    kind_no = coalesce(
        *[
            when(strict_cast(value, name).isNotNull(), number)
            for number, name in enumerate(KIND_BY_TYPE_NAME)
        ]
    )
    has_kind = col("kind_no").isNotNull()
    tallies = (
        with_column_no_pushdown(
            lines.filter(col("line_no") > 1), "fields", split_fields(line)
        )
        .filter(has_valid_quoting(line, col("fields")))
        .select(
            "table_name",
            size("fields").alias("width"),
            posexplode("fields").alias("position", "field"),
        )
        .withColumn("value", unquote(col("field")))
        .groupBy(*column, kind_no.alias("kind_no"))
        .count()
        .groupBy(*column)
        .agg(
            F.max(when(has_kind, struct("count", "kind_no"))).alias("winner"),
            total(when(has_kind, col("count"))).alias("filled"),
            total(when(~has_kind, col("count"))).alias("empty"),
        )
    )
    return columns.join(tallies, column, "left").select(
        "table_name",
        (col("position") + 1).cast("long").alias("column_no"),
        "column_name",
        coalesce(get(lit(kinds), "winner.kind_no"), lit("string")).alias(
            "detected_type"
        ),
        zero_if_null("winner.count").alias("fitting_values"),
        (zero_if_null("filled") - zero_if_null("winner.count")).alias("other_values"),
        zero_if_null("empty").alias("empty_values"),
    )
