"""Adjusted odds ratios relating first-week feature usage to retention."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, when

from growthlens.domain import FEATURES, FREE_PLAN, TREATMENT
from growthlens.functions.numeric import count_distinct_small, zero_if_null
from growthlens.operators.activity import active_sessions
from growthlens.operators.reshape import create_local_dataframe


def retention_driver_model(
    users: DataFrame,
    sessions: DataFrame,
    *,
    features: Sequence[str] = FEATURES,
    penalty: float = 1.0,
) -> DataFrame:
    """Estimate odds ratios of day-30 retention among activated users with a ridge logistic regression.

    The predictors are first-week use of each of `features`, active days, a paid plan and the treatment.
    All are discrete, so one pass reduces any number of users to at most `32 * 2^len(features)` covariate
    patterns, on which the regression is solved exactly. The result is empty unless both outcomes occur.
    """
    day = datediff("activity_date", "signup_date")
    in_first_week = day.between(0, 6)
    tracked_feature = when(col("feature_name").isin(*features), col("feature_name"))
    usage = (
        active_sessions(sessions)
        .select("user_id", "activity_date", tracked_feature.alias("feature"))
        .distinct()
    )
    terms = {
        "active_days": count_distinct_small(when(in_first_week, day)),
        "paid_plan": col("plan_type") != FREE_PLAN,
        "treatment": col("ab_variant") == TREATMENT,
        **{
            feature: bool_or(in_first_week & (col("feature") == feature))
            for feature in features
        },
    }
    pattern_counts = (
        users.filter(col("activated") & col("d30_retained").isNotNull())
        .join(usage, "user_id", "left")
        .groupBy("user_id", "plan_type", "ab_variant", "d30_retained")
        .agg(
            *[
                zero_if_null(value.cast("int")).alias(term)
                for term, value in terms.items()
            ]
        )
        .groupBy(*terms)
        .agg(count("*"), count_if("d30_retained"))
    )
    table = np.array(sorted(pattern_counts.collect()), dtype=float).reshape(
        -1, len(terms) + 2
    )
    predictors = table[:, :-2]
    trials = table[:, -2]
    successes = table[:, -1]

    rows = []
    if 0 < successes.sum() < trials.sum():
        odds_ratios = np.exp(ridge_logistic(predictors, trials, successes, penalty))
        rows = [
            (term, float(ratio), int(trials.sum()))
            for term, ratio in zip(["intercept", *terms], odds_ratios)
        ]
    return create_local_dataframe(
        users.sparkSession, rows, "term string, odds_ratio double, user_count long"
    )


def ridge_logistic(
    predictors: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit grouped ridge logistic regression by damped Newton steps; return the unpenalised intercept, then the slopes."""
    design = np.column_stack([np.ones(len(predictors)), predictors])
    penalties = np.r_[0.0, np.full(predictors.shape[1], penalty)]

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            trials @ np.logaddexp(0, logits)
            - successes @ logits
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(200):
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (trials * probabilities - successes) + penalties * weights
        hessian = (
            design.T * (trials * probabilities * (1 - probabilities))
        ) @ design + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
