"""General-purpose DataFrame helpers shared across reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator that explodes each input row into `rows`, which map output names to columns or literals."""

    def as_column(value: object) -> Column:
        return lit(value).cast("long") if type(value) is int else lit(value)

    structs = [
        struct(*[as_column(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return inline(array(*structs))


def join_groups(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregates on their grouping columns using null-safe equality."""
    right_keys = {key: f"right_{key}" for key in by}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def running_total(value: Column | str, by: Sequence[str], order_col: str) -> Column:
    """Return the cumulative sum of `value` within each group. Intended for pre-aggregated rows."""
    return F.sum(value).over(
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def fill_calendar(
    df: DataFrame, by: Sequence[str], date_col: str, *, step_days: int = 1
) -> DataFrame:
    """Fill missing dates in each group's time series with zero counts."""
    count_cols = [name for name in df.columns if name not in (*by, date_col)]
    gap_end = coalesce(
        date_sub(
            lead(date_col).over(Window.partitionBy(*by).orderBy(date_col)), step_days
        ),
        date_col,
    )
    return (
        df.withColumn("gap_end", gap_end)
        .withColumn(
            "offset",
            explode(sequence(lit(0), datediff("gap_end", date_col), lit(step_days))),
        )
        .select(
            *by,
            date_add(date_col, "offset").alias(date_col),
            *[
                when(col("offset") == 0, col(name)).otherwise(0).alias(name)
                for name in count_cols
            ],
        )
    )


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so downstream filters do not re-evaluate `expr`."""
    return df.withColumn(name, explode(array(expr)))
