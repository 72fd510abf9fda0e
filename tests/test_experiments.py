"""Tests for A/B experiment statistics against hand-computed values."""

import math

import pytest
from pyspark.sql.functions import col

from growthlens.functions.statistics import two_sided_p_value
from growthlens.operators import experiments
from growthlens.operators.experiments import NOT_SIGNIFICANT, SIGNIFICANT, Experiment
from tests.builders import session, subscription, user


def make_variant_users(variant: str, conversions: int, size: int) -> list[dict]:
    return [
        user(f"{variant}{i}", ab_variant=variant, activated=i < conversions or None)
        for i in range(size)
    ]


@pytest.fixture
def users(frames):
    return frames.users(
        *make_variant_users("control", 50, 100),
        *make_variant_users("treatment", 65, 100),
        *make_variant_users("Control", 0, 7),
    )


def test_z_test_matches_hand_computed_values(users):
    row = experiments.ab_z_test(users).first()
    assert tuple(row) == (
        100,
        100,
        50.0,
        65.0,
        15.0,
        30.0,
        2.146,
        SIGNIFICANT,
        NOT_SIGNIFICANT,
    )


def test_swapping_arms_negates_z_score_and_preserves_p_value(users):
    original = experiments.ab_p_value(users).first()
    swapped = experiments.ab_p_value(
        users, experiment=Experiment(control="treatment", treatment="control")
    ).first()
    assert (
        original.p_value == pytest.approx(0.0319, abs=1e-4) and original.is_significant
    )
    assert (swapped.z_score, swapped.p_value) == (-original.z_score, original.p_value)


def test_z_test_returns_row_when_arm_is_missing(frames):
    row = experiments.ab_z_test(
        frames.users(*make_variant_users("control", 1, 32))
    ).first()
    assert tuple(row) == (
        32,
        None,
        3.13,
        None,
        None,
        None,
        None,
        NOT_SIGNIFICANT,
        NOT_SIGNIFICANT,
    )


def test_p_values_match_erfc_within_tolerance(spark):
    z = col("id") / 50
    for z_score, p_value in (
        spark.range(-500, 2_500).select(z, two_sided_p_value(z)).collect()
    ):
        assert 0 <= p_value <= 1
        assert p_value == pytest.approx(
            math.erfc(abs(z_score) / math.sqrt(2)), abs=1e-6
        )


def test_one_sample_minimum_detectable_effect_is_smaller_than_two_sample(users):
    one_sample = (
        experiments.ab_sample_size_check(users).filter("ab_variant = 'control'").first()
    )
    two_sample = experiments.ab_power(users).first()
    assert one_sample.min_detectable_effect_pp == 14.0
    assert two_sample.detectable_effect_pp == pytest.approx(14 * math.sqrt(2))
    assert (two_sample.required_per_arm, two_sample.is_powered) == (4_356, False)


def test_required_sample_size_is_not_rounded_up_by_floating_point_error(frames):
    assert (
        experiments.ab_power(frames.users(*make_variant_users("control", 1, 10)))
        .first()
        .required_per_arm
        == 1_568
    )


def test_join_fan_out_inflates_secondary_metrics_but_not_guardrails(frames):
    tables = (
        frames.users(user("a", d7_retained=True)),
        frames.sessions(*[session("a") for _ in range(3)]),
        frames.subscriptions(subscription("a"), subscription("a")),
    )
    assert experiments.ab_secondary_metrics(*tables).first().d7_retention_pct == 600.0
    assert experiments.ab_guardrails(*tables).first().d7_retention_pct == 100.0
