"""A/B test analysis: treatment effects, guardrail metrics and statistical power."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    nullif,
    sqrt,
    when,
)

from growthlens.domain import CONTROL, TREATMENT
from growthlens.functions.numeric import (
    is_true,
    percent,
    percent_of_rows,
    safe_divide,
    total,
)
from growthlens.functions.statistics import (
    POWER_FACTOR,
    Z_95,
    Z_99,
    pooled_z_score,
    two_sample_standard_error,
    two_sided_p_value,
)
from growthlens.operators.activity import (
    active_sessions,
    distinct_active_sessions,
    mean_messages,
    mean_minutes,
    aggregate_per_user,
    session_totals,
)
from growthlens.operators.reshape import explode_rows

# Significance labels in the output of `ab_z_test`.
SIGNIFICANT = "SIGNIFICANT ✓"
NOT_SIGNIFICANT = "NOT SIGNIFICANT ✗"

SUBGROUP_DIMENSIONS = ("product", "platform", "country", "signup_source", "segment")


@dataclass(frozen=True)
class Experiment:
    """Experiment configuration: the user table's variant and boolean outcome columns, and the two arm names."""

    variant: str = "ab_variant"
    metric: str = "activated"
    control: str = CONTROL
    treatment: str = TREATMENT

    def enrolled(self, users: DataFrame) -> DataFrame:
        """Return users in either arm, with `is_treated` and `converted`. A null outcome counts as not converted."""
        return users.filter(
            col(self.variant).isin(self.control, self.treatment)
        ).withColumns(
            {
                "is_treated": col(self.variant) == self.treatment,
                "converted": is_true(self.metric),
            }
        )


ACTIVATION = Experiment()


def _arm_summary() -> list[Column]:
    """Return aggregates over enrolled users for each arm's sample size and conversion rate."""
    arm_filters = {"control": ~col("is_treated"), "treatment": col("is_treated")}
    return [
        *[count_if(in_arm).alias(f"n_{arm}") for arm, in_arm in arm_filters.items()],
        *[
            safe_divide(count_if(in_arm & col("converted")), count_if(in_arm)).alias(
                f"{arm}_rate"
            )
            for arm, in_arm in arm_filters.items()
        ],
    ]


def _z_score() -> Column:
    return pooled_z_score(
        col("control_rate"), col("n_control"), col("treatment_rate"), col("n_treatment")
    )


def ab_z_test(users: DataFrame, *, experiment: Experiment = ACTIVATION) -> DataFrame:
    """Return a one-row summary with both conversion rates, the lift and a pooled two-proportion z-test.

    All statistics use rates rounded to four decimals, so the reported figures are consistent with
    each other. `ab_p_value` tests the unrounded rates.
    """
    summary = (
        experiment.enrolled(users)
        .agg(*_arm_summary())
        .select(
            *[
                nullif(size, lit(0)).alias(size)
                for size in ("n_control", "n_treatment")
            ],
            *[
                F.round(rate, 4).alias(rate)
                for rate in ("control_rate", "treatment_rate")
            ],
        )
        .withColumns(
            {"lift": col("treatment_rate") - col("control_rate"), "z": _z_score()}
        )
    )

    def label_significance(critical_value: float) -> Column:
        return when(F.abs("z") > critical_value, SIGNIFICANT).otherwise(NOT_SIGNIFICANT)

    return summary.select(
        "n_control",
        "n_treatment",
        F.round(col("control_rate") * 100, 2).alias("control_activation_pct"),
        F.round(col("treatment_rate") * 100, 2).alias("treatment_activation_pct"),
        F.round(col("lift") * 100, 2).alias("absolute_lift_pp"),
        percent("lift", "control_rate", 2).alias("relative_lift_pct"),
        F.round("z", 3).alias("z_score"),
        label_significance(Z_95).alias("significance_at_95pct"),
        label_significance(Z_99).alias("significance_at_99pct"),
    )


def ab_p_value(
    users: DataFrame, *, experiment: Experiment = ACTIVATION, alpha: float = 0.05
) -> DataFrame:
    """Return one row with the z-score of the unrounded rates and its two-sided p-value."""
    return (
        experiment.enrolled(users)
        .agg(*_arm_summary())
        .withColumn("z_score", _z_score())
        .withColumn("p_value", two_sided_p_value(col("z_score")))
        .withColumn("is_significant", is_true(col("p_value") < alpha))
    )


def ab_power(
    users: DataFrame,
    *,
    experiment: Experiment = ACTIVATION,
    lift: float = 0.03,
    power_factor: float = POWER_FACTOR,
) -> DataFrame:
    """Return one row with the sample size per arm needed to detect `lift` and the current minimum detectable effect."""
    baseline = col("control_rate")
    n_control = col("n_control")
    n_treatment = col("n_treatment")
    # Round before the ceiling so floating-point error does not add a user when the exact result is an integer.
    n_required = ceil(
        F.round(2 * power_factor**2 * baseline * (1 - baseline) / lift**2, 8)
    )
    return (
        experiment.enrolled(users)
        .agg(*_arm_summary())
        .select(
            n_control,
            n_treatment,
            baseline.alias("baseline_rate"),
            n_required.alias("required_per_arm"),
            (
                100
                * power_factor
                * two_sample_standard_error(baseline, n_control, n_treatment)
            ).alias("detectable_effect_pp"),
            is_true(least(n_control, n_treatment) >= n_required).alias("is_powered"),
        )
    )


def ab_sample_size_check(
    users: DataFrame,
    *,
    by: Sequence[str] = ("ab_variant",),
    metric: str = "activated",
    power_factor: float = POWER_FACTOR,
) -> DataFrame:
    """Return each arm's size, conversion rate and approximate one-sample MDE. See `ab_power` for the two-sample MDE."""
    rate = safe_divide("conversions", "sample_size")
    min_detectable_effect = power_factor * sqrt(
        safe_divide(rate * (1 - rate), "sample_size")
    )
    return (
        users.groupBy(*by)
        .agg(count("*").alias("sample_size"), count_if(metric).alias("conversions"))
        .select(
            "*",
            F.round(rate * 100, 2).alias("conversion_rate_pct"),
            F.round(min_detectable_effect * 100, 2).alias("min_detectable_effect_pp"),
        )
    )


def ab_subgroup_effects(
    users: DataFrame,
    *,
    experiment: Experiment = ACTIVATION,
    dimensions: Sequence[str] = SUBGROUP_DIMENSIONS,
) -> DataFrame:
    """Return the lift per subgroup of `dimensions`, with `split_z`, the sample ratio mismatch z-score against 50/50."""
    n_control = col("n_control")
    n_treatment = col("n_treatment")
    subgroups = explode_rows(
        {"dimension": name, "subgroup": col(name).cast("string")} for name in dimensions
    )
    return (
        experiment.enrolled(users)
        .select("is_treated", "converted", subgroups)
        .groupBy("dimension", "subgroup")
        .agg(*_arm_summary())
        .select(
            "dimension",
            "subgroup",
            n_control,
            n_treatment,
            (100 * (col("treatment_rate") - col("control_rate"))).alias("lift_pp"),
            _z_score().alias("z_score"),
            is_true(F.abs(_z_score()) > Z_95).alias("is_significant"),
            safe_divide(n_treatment - n_control, sqrt(n_control + n_treatment)).alias(
                "split_z"
            ),
        )
    )


def _with_usage_and_billing(
    users: DataFrame, sessions: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    usage = aggregate_per_user(sessions, *session_totals())
    billing = subscriptions.groupBy("user_id").agg(count("*").alias("subscriptions"))
    return users.join(usage, "user_id", "left").join(billing, "user_id", "left")


def ab_secondary_metrics(
    users: DataFrame,
    sessions: DataFrame,
    subscriptions: DataFrame,
    *,
    by: Sequence[str] = ("ab_variant",),
) -> DataFrame:
    """Compute engagement, retention and conversion per arm, weighting users by session count times subscription count.

    This legacy report divides weighted totals by unweighted user counts, so its rates can far
    exceed 100%. It is kept for continuity; `ab_guardrails` avoids the double counting. The weights
    reproduce the fan-out of a session-subscription join without materializing its rows.
    """
    billing_weight = coalesce("subscriptions", lit(1)).cast("double")
    weight = coalesce("sessions", lit(1)) * billing_weight

    def weighted_percent(condition: Column, decimals: int) -> Column:
        return percent(total(when(condition, weight)), count("*"), decimals)

    return (
        _with_usage_and_billing(users, active_sessions(sessions), subscriptions)
        .groupBy(*by)
        .agg(
            count("*").alias("total_users"),
            F.round(mean_minutes(billing_weight), 1).alias("avg_session_minutes"),
            F.round(mean_messages(billing_weight), 1).alias("avg_messages_per_session"),
            weighted_percent(col("d7_retained"), 1).alias("d7_retention_pct"),
            weighted_percent(col("d30_retained"), 1).alias("d30_retention_pct"),
            weighted_percent(col("subscriptions").isNotNull(), 2).alias(
                "pro_conversion_pct"
            ),
        )
        .orderBy(*by)
    )


def ab_guardrails(
    users: DataFrame,
    sessions: DataFrame,
    subscriptions: DataFrame,
    *,
    by: Sequence[str] = ("ab_variant",),
) -> DataFrame:
    """Compute engagement, retention and conversion guardrail metrics, counting each user and session once."""
    deduplicated_sessions = distinct_active_sessions(
        sessions, "user_id", "duration_seconds", "message_count"
    )
    return (
        _with_usage_and_billing(users, deduplicated_sessions, subscriptions)
        .groupBy(*by)
        .agg(
            count("*").alias("total_users"),
            total("sessions").alias("session_count"),
            mean_minutes().alias("avg_session_minutes"),
            mean_messages().alias("avg_messages_per_session"),
            percent_of_rows("d7_retained").alias("d7_retention_pct"),
            percent_of_rows("d30_retained").alias("d30_retention_pct"),
            percent_of_rows(col("subscriptions").isNotNull()).alias(
                "paid_conversion_pct"
            ),
        )
    )
