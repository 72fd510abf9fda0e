"""Streaming jobs that track new users through onboarding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when
from pyspark.sql.streaming import DataStreamWriter

from growthlens.domain import (
    ACCOUNT_CREATED,
    FIRST_MESSAGE,
    ONBOARDING_STEP,
    PROFILE_SETUP,
    SESSION_STARTED,
)
from growthlens.functions.dates import seconds
from growthlens.functions.numeric import is_true, percent, total
from growthlens.operators.experiments import ACTIVATION, Experiment
from growthlens.operators.funnels import onboarding_step
from growthlens.operators.reshape import (
    running_total,
    union_all,
    with_column_no_pushdown,
)
from growthlens.sources.table import Table
from growthlens.streaming.plumbing import for_each_result, upsert_min_max

# Onboarding stages in funnel order, each mapped to the column recording when it was first reached.
MILESTONES = {
    "created": "created_at",
    "profile_setup": "profile_at",
    "first_message": "first_message_at",
    "first_session": "first_session_at",
}


def track_onboarding(events: DataFrame, target: str) -> DataStreamWriter:
    """Maintain each user's `MILESTONES`, furthest stage and 24-hour activation flag, writing only changed rows."""
    name = col("event_name")
    step = col("step")
    stage = (
        when(name == ACCOUNT_CREATED, "created")
        .when(name == SESSION_STARTED, "first_session")
        .when(step.isin(PROFILE_SETUP, FIRST_MESSAGE), step)
    )
    filtered = events.filter(
        name.isin(ACCOUNT_CREATED, ONBOARDING_STEP, SESSION_STARTED)
        & col("user_id").isNotNull()
    )
    ts_cols = [
        when(stage == milestone, col("event_timestamp")).alias(c)
        for milestone, c in MILESTONES.items()
    ]
    milestones = with_column_no_pushdown(filtered, "step", onboarding_step()).filter(
        stage.isNotNull()
    )
    created_at = col("created_at")
    max_stage = coalesce(
        *[
            when(col(c).isNotNull(), milestone)
            for milestone, c in reversed(MILESTONES.items())
        ]
    )
    is_activated = is_true(
        col("first_message_at").between(created_at, created_at + seconds(24 * 3_600))
    )
    derived = {"stage": max_stage, "activated_24h": is_activated}
    return upsert_min_max(
        milestones.select("user_id", *ts_cols),
        "user_id",
        target,
        "progress",
        derived=derived,
    )


def onboarding_progress(spark: SparkSession, target: str) -> DataFrame:
    """Read the table maintained by `track_onboarding`."""
    return Table(spark, f"{target}/progress").read()


def monitor_experiment(
    events: DataFrame,
    users: DataFrame,
    target: str,
    *,
    experiment: Experiment = ACTIVATION,
) -> DataStreamWriter:
    """Maintain a readout of first-message conversion per variant and signup date, with cumulative rates.

    Stateful deduplication keeps only each user's first conversion, so the join with `users` and the
    downstream counts see each user once.
    """
    variant = experiment.variant
    enrolled = experiment.enrolled(users).select("user_id", variant, "signup_date")
    conversions = (
        events.filter(col("event_name") == ONBOARDING_STEP)
        .filter(onboarding_step() == FIRST_MESSAGE)
        .select("user_id")
        .dropDuplicates()
        .join(enrolled, "user_id")
        .groupBy(variant, "signup_date")
        .agg(count("*").alias("conversions"))
    )
    signups = enrolled.groupBy(variant, "signup_date").agg(count("*").alias("signups"))

    def publish_readout(conversion_counts: DataFrame) -> None:
        readout = (
            union_all([conversion_counts, signups])
            .groupBy(variant, "signup_date")
            .agg(
                total("signups").alias("signups"),
                total("conversions").alias("conversions"),
            )
            .withColumn(
                "cumulative_signups", running_total("signups", [variant], "signup_date")
            )
            .withColumn(
                "cumulative_conversions",
                running_total("conversions", [variant], "signup_date"),
            )
            .withColumn(
                "cumulative_rate_pct",
                percent("cumulative_conversions", "cumulative_signups"),
            )
        )
        Table(readout.sparkSession, f"{target}/readout").replace(readout)

    return for_each_result(conversions, target, publish_readout, "complete")


def experiment_readout(spark: SparkSession, target: str) -> DataFrame:
    """Read the table maintained by `monitor_experiment`."""
    return Table(spark, f"{target}/readout").read()
