"""Uplift modelling of an experiment's heterogeneous treatment effects."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, greatest, lit, ln, struct, when

from growthlens.functions.numeric import safe_divide, total
from growthlens.models.classifier import (
    SHRINKAGE_EXAMPLES,
    fit_category_encoder,
    fit_classifier,
    save_and_reload,
    with_score,
)
from growthlens.operators.experiments import ACTIVATION, Experiment
from growthlens.operators.reshape import explode_rows
from growthlens.operators.skew import join_dimension
from growthlens.runtime import cached
from growthlens.sources.publishing import materialize, publishing, table_path

# Covariates fixed before treatment. Segments and retention flags are outcomes, so they cannot be features.
PRE_TREATMENT_ATTRIBUTES = (
    "product",
    "plan_type",
    "country",
    "platform",
    "signup_source",
)


def ab_uplift_model(
    users: DataFrame,
    target: str,
    *,
    experiment: Experiment = ACTIVATION,
    attributes: Sequence[str] = PRE_TREATMENT_ATTRIBUTES,
) -> DataFrame:
    """Predict each user's conversion probability under control and treatment, and the `uplift` between the two.

    Fits one logistic regression on the enrolled users, with main effects for each attribute and the
    treatment, plus treatment-attribute interactions. The interactions are shrunk toward the average effect
    to the extent that subgroup differences are explained by noise. Users outside the experiment are scored
    too, since a rollout would reach them. Publishes the model, the `scores`, and the
    `profiles` lookup table that the scores are joined from.
    """
    # All features are categorical, so training needs only the user count for each combination.
    with cached(
        experiment.enrolled(users)
        .groupBy(*attributes, "is_treated", "converted")
        .count()
    ) as cells:
        model = _fit(cells, attributes)

    with publishing(users.sparkSession, target) as output_dir:
        profiles = _score_profiles(
            save_and_reload(model, output_dir), users.select(*attributes).distinct()
        )
        stored_profiles = materialize(profiles, table_path(output_dir, "profiles"))
        user_profiles = users.select(
            "user_id", experiment.variant, struct(*attributes).alias("profile")
        )
        scores = join_dimension(
            user_profiles, stored_profiles, ["profile"], spread_by="user_id"
        ).drop("profile")
        return materialize(scores, table_path(output_dir, "scores"))


def _score_profiles(model: PipelineModel, combinations: DataFrame) -> DataFrame:
    """Return each attribute combination as a `profile`, with its control and treatment probabilities and uplift."""
    attributes = combinations.columns
    scored = combinations
    for name, is_treated in {"control_chance": False, "treatment_chance": True}.items():
        predictions = with_score(
            model, _with_treatment_features(scored, lit(is_treated), attributes)
        )
        scored = predictions.select(*scored.columns, col("score").alias(name))
    uplift = col("treatment_chance") - col("control_chance")
    return scored.withColumns({"uplift": uplift, "profile": struct(*attributes)}).drop(
        *attributes
    )


def _with_treatment_features(
    df: DataFrame, is_treated: Column, attributes: Sequence[str]
) -> DataFrame:
    interactions = {
        f"{name}_in_arm": concat(is_treated.cast("string"), name) for name in attributes
    }
    return df.withColumns({"arm": is_treated.cast("double") - 0.5, **interactions})


def _fit(cells: DataFrame, attributes: Sequence[str]) -> PipelineModel:
    # The ridge penalty implies a prior variance of about 4 / SHRINKAGE_EXAMPLES per coefficient, and an effect
    # is the difference of two coefficients. Scale the interactions so its prior variance matches the estimate.
    scale = math.sqrt(_effect_variance(cells, attributes) * SHRINKAGE_EXAMPLES / 8)
    examples = _with_treatment_features(cells, col("is_treated"), attributes)
    interaction_encoder = fit_category_encoder(
        examples, [f"{name}_in_arm" for name in attributes], "subgroups"
    )
    scales = [scale] * len(interaction_encoder.stages[-1].vocabulary)
    interaction_scaler = ElementwiseProduct(
        scalingVec=scales, inputCol="subgroups", outputCol="effects"
    )
    return fit_classifier(
        examples,
        "converted",
        numeric=["arm"],
        vectors=["categories", "effects"],
        encoders=[
            fit_category_encoder(examples, attributes),
            interaction_encoder,
            interaction_scaler,
        ],
        weight=col("count"),
    )


def _effect_variance(cells: DataFrame, attributes: Sequence[str]) -> float:
    """Estimate the between-subgroup variance of the log odds ratio, net of sampling error, pooled over `attributes`.

    Uses the method-of-moments estimator of DerSimonian and Laird (1986).
    """
    is_treated = col("is_treated")
    converted = col("converted")
    treated_successes, treated_failures, control_successes, control_failures = (
        counts
    ) = [
        total(when(arm & outcome, col("count"))) + 0.5
        for arm in (is_treated, ~is_treated)
        for outcome in (converted, ~converted)
    ]
    effect = col("effect")
    precision = col("precision")
    cochran_q = F.sum(precision * effect * effect) - F.pow(
        F.sum(precision * effect), 2
    ) / F.sum(precision)
    variance = (
        cells.select(
            "*",
            explode_rows(
                {"attribute": name, "subgroup": col(name)} for name in attributes
            ),
        )
        .groupBy("attribute", "subgroup")
        .agg(
            ln(
                treated_successes
                * control_failures
                / (treated_failures * control_successes)
            ).alias("effect"),
            (1 / sum(1 / count for count in counts)).alias("precision"),
        )
        .groupBy("attribute")
        .agg(
            (cochran_q - (F.count("*") - 1)).alias("excess"),
            (F.sum(precision) - F.sum(precision * precision) / F.sum(precision)).alias(
                "evidence"
            ),
        )
        .agg(greatest(safe_divide(F.sum("excess"), F.sum("evidence") + 1), lit(0.0)))
    )
    return variance.first()[0]
