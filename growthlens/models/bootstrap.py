"""Bootstrap confidence intervals for an experiment's treatment effects."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    inline,
    lit,
    percentile,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from growthlens.functions.numeric import zero_if_null, safe_divide
from growthlens.operators.activity import activity_calendar
from growthlens.operators.experiments import ACTIVATION, Experiment


def ab_bootstrap_interval(
    users: DataFrame,
    sessions: DataFrame,
    subscriptions: DataFrame,
    *,
    experiment: Experiment = ACTIVATION,
    resamples: int = 2_000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Estimate the treatment effect on conversion, active days and revenue per user, with percentile intervals.

    Uses the Poisson bootstrap, which gives each user a Poisson(1) weight in every resample. The
    combined weight of n users with identical metric values is Poisson(n), so users are aggregated
    into such cells first and the resampling cost does not grow with the number of users.
    """
    metrics = {
        experiment.metric: col("converted"),
        "active_days": zero_if_null(array_size("active_on")),
        "revenue_usd": zero_if_null("revenue"),
    }
    cells = (
        experiment.enrolled(users)
        .join(activity_calendar(sessions), "user_id", "left")
        .join(
            subscriptions.groupBy("user_id").agg(F.sum("revenue_usd").alias("revenue")),
            "user_id",
            "left",
        )
        .groupBy(
            "is_treated",
            array(*[value.cast("double") for value in metrics.values()]).alias(
                "figures"
            ),
        )
        .count()
        .withColumn(
            "seed", shiftrightunsigned(xxhash64(lit(seed), "is_treated", "figures"), 1)
        )
    )
    return _percentile_intervals(
        _resampled_totals(cells, resamples), list(metrics), confidence
    )


def _percentile_intervals(
    totals: DataFrame, metrics: Sequence[str], confidence: float
) -> DataFrame:
    """Return each metric's observed arm means and the equal-tailed bootstrap interval of their difference."""

    def compute_arm_means(in_arm: Column) -> Column:
        size = F.sum(when(in_arm, col("size")))
        return array(
            *[
                safe_divide(F.sum(when(in_arm, col("sums")[index])), size)
                for index in range(len(metrics))
            ]
        )

    def summarise_metric(metric: str, index: int) -> Column:
        control = col("control")[index]
        treatment = col("treatment")[index]
        is_observed = col("resample") == 0
        bounds = percentile(
            when(~is_observed, treatment - control),
            [(1 - confidence) / 2, (1 + confidence) / 2],
        )
        return struct(
            lit(metric).alias("metric"),
            F.max(when(is_observed, control)).alias("control_mean"),
            F.max(when(is_observed, treatment)).alias("treatment_mean"),
            F.max(when(is_observed, treatment - control)).alias("difference"),
            bounds[0].alias("ci_low"),
            bounds[1].alias("ci_high"),
        )

    return (
        totals.groupBy("resample")
        .agg(
            compute_arm_means(~col("is_treated")).alias("control"),
            compute_arm_means(col("is_treated")).alias("treatment"),
        )
        .agg(
            array(
                *[
                    summarise_metric(metric, index)
                    for index, metric in enumerate(metrics)
                ]
            ).alias("readouts")
        )
        .select(inline("readouts"))
    )


def _resampled_totals(cells: DataFrame, resamples: int) -> DataFrame:
    """Return the sampled user count (`size`) and metric `sums` per partition, arm and resample.

    Resample 0 is the observed data. Each cell has its own seed, so sampling is deterministic
    regardless of partitioning or task retries.
    """

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for cell in batch.to_pylist():
                weights = np.random.default_rng(cell["seed"]).poisson(
                    cell["count"], resamples
                )
                contribution = np.outer(
                    np.r_[cell["count"], weights], [1.0, *cell["figures"]]
                )
                totals[cell["is_treated"]] = (
                    totals.get(cell["is_treated"], 0) + contribution
                )
        for is_treated, arm_totals in totals.items():
            yield pa.record_batch(
                {
                    "is_treated": np.full(len(arm_totals), is_treated),
                    "resample": np.arange(len(arm_totals), dtype=np.int64),
                    "size": arm_totals[:, 0],
                    "sums": arm_totals[:, 1:].tolist(),
                }
            )

    return cells.mapInArrow(
        resample_partition,
        "is_treated boolean, resample long, size double, sums array<double>",
    )
