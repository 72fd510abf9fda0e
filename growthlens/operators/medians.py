"""Exact medians for groups of any size.

Spark's `median` collects all distinct values of a group in one task. This module instead splits each
group into narrow value buckets, uses their counts to locate the median, and sorts only its bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log1p, signum, when

from growthlens.operators.reshape import join_groups, running_total

# Each log-scale bucket is 0.1% wide, so 64-bit values fall into fewer than 90,000 buckets per group.
BUCKETS_PER_LOG_UNIT = 1_000


def exact_medians(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return the non-null `value_count` and exact `median` of `value_col` per group, omitting all-null groups."""
    value = col(value_col).cast("double")
    bucket = floor(signum("number") * log1p(F.abs("number")) * BUCKETS_PER_LOG_UNIT)
    histogram = (
        df.filter(value.isNotNull())
        .groupBy(*by, value.alias("number"))
        .count()
        .withColumn("band", bucket)
    )

    median_buckets = (
        histogram.groupBy(*by, "band")
        .agg(F.sum("count").alias("count"))
        .withColumn("up_to", running_total("count", by, "band"))
        .withColumn("value_count", F.sum("count").over(Window.partitionBy(*by)))
        .filter(_contains_median_rank())
        .select(
            *by,
            "band",
            "value_count",
            (col("up_to") - col("count")).alias("below_band"),
        )
    )
    return (
        join_groups(histogram, median_buckets, [*by, "band"])
        .withColumn(
            "up_to", col("below_band") + running_total("count", [*by, "band"], "number")
        )
        .filter(_contains_median_rank())
        .groupBy(*by)
        .agg(F.max("value_count").alias("value_count"), avg("number").alias("median"))
    )


def describe_days(df: DataFrame, by: Sequence[str], days_col: str) -> DataFrame:
    """Return the `value_count`, `mean` and exact `median` of `days_col` per group.

    Day counts have low cardinality, so a plain histogram is enough and no bucketing is needed.
    """
    return (
        df.groupBy(*by, days_col)
        .count()
        .withColumn("up_to", running_total("count", by, days_col))
        .withColumn("value_count", F.sum("count").over(Window.partitionBy(*by)))
        .groupBy(*by)
        .agg(
            F.sum("count").alias("value_count"),
            (F.sum(col(days_col) * col("count")) / F.sum("count")).alias("mean"),
            avg(when(_contains_median_rank(), col(days_col))).alias("median"),
        )
    )


def _contains_median_rank() -> Column:
    """Check whether the `count` ranks ending at `up_to` include a median rank of the `value_count` values."""
    return col("value_count").between(
        2 * (col("up_to") - col("count")), 2 * col("up_to")
    )
