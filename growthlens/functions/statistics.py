"""Normal-approximation statistics for comparing two proportions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, sqrt

from growthlens.functions.numeric import safe_divide

# Two-sided critical values at 95% and 99% confidence, and the factor for 80% power at the 5% level.
Z_95 = 1.96
Z_99 = 2.576
POWER_FACTOR = 2.8

# The normal tail approximation of Abramowitz and Stegun (formula 26.2.17), accurate to 7.5e-8.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def two_sample_standard_error(rate: Column, size_a: Column, size_b: Column) -> Column:
    """Return the standard error of the difference between two sample proportions with a common `rate`."""
    return sqrt(
        rate * (1 - rate) * (safe_divide(lit(1), size_a) + safe_divide(lit(1), size_b))
    )


def pooled_z_score(
    rate_a: Column, size_a: Column, rate_b: Column, size_b: Column
) -> Column:
    """Return the pooled two-proportion z-score: positive if `rate_b` is higher, null if the variance is zero."""
    pooled_rate = safe_divide(rate_a * size_a + rate_b * size_b, size_a + size_b)
    return safe_divide(
        rate_b - rate_a, two_sample_standard_error(pooled_rate, size_a, size_b)
    )


def two_sided_p_value(z_score: Column) -> Column:
    """Return the two-sided p-value of `z_score` under the standard normal distribution."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z_score))
    polynomial = sum(
        coefficient * F.pow(t, power)
        for power, coefficient in enumerate(_TAIL_COEFFICIENTS, start=1)
    )
    return 2 * polynomial * exp(-z_score * z_score / 2) / math.sqrt(2 * math.pi)
