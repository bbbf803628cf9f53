"""Math and statistics functions that are not built into Spark."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# The asymptotic series below are accurate to double precision for arguments at least this large.
_SHIFT = 12


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor. The result is exact for any bigint."""
    divisor = F.lit(divisor)
    return F.call_function("div", value, divisor) - (value % divisor < 0).cast("int")


def meets_min_fraction(count: Column, total: Column, min_fraction: Fraction) -> Column:
    """Check whether ``count`` is at least ``min_fraction`` of ``total``, without rounding error."""
    return count * min_fraction.denominator >= total * min_fraction.numerator


def wilson_lower_bound(positives: Column, total: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    p = positives / total
    margin = z * F.sqrt(p * (1 - p) / total + z**2 / (4.0 * total * total))
    return (p + z**2 / (2 * total) - margin) / (1 + z**2 / total)


def two_sided_p(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution.

    Uses a power series near zero and Laplace's continued fraction in the tails.
    """
    z, term_indices = F.abs(z), F.sequence(F.lit(80), F.lit(1))
    series = F.aggregate(
        term_indices, F.lit(1.0), lambda acc, k: 1 + acc * z * z / (2 * k + 1)
    )
    continued_fraction = F.aggregate(term_indices, z, lambda acc, k: z + k / acc)
    twice_density = 2 * F.exp(-z * z / 2) / math.sqrt(math.tau)
    return F.when(z < 2.5, 1 - twice_density * z * series).otherwise(
        twice_density / continued_fraction
    )


def signed_log(value: Column) -> Column:
    """Compute ``sign(x) * ln(1 + |x|)``, which compresses heavy tails on both sides of zero."""
    value = value.cast("double")
    return F.signum(value) * F.log1p(F.abs(value))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + e^x)`` without overflow: the log loss of a negative label at logit ``x``."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def log_gamma(value: Column) -> Column:
    """Compute the log-gamma function of a positive number using Stirling's series."""
    x = value + _SHIFT
    s = 1 / (x * x)
    series = (1 / 12 - s * (1 / 360 - s * (1 / 1260 - s * (1 / 1680 - s / 1188)))) / x
    shifted = (x - 0.5) * F.log(x) - x + math.log(math.tau) / 2 + series
    return shifted - F.log(math.prod(value + step for step in range(_SHIFT)))


def digamma(value: Column) -> Column:
    """Compute the derivative of :func:`log_gamma`."""
    x = value + _SHIFT
    s = 1 / (x * x)
    series = s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s * (1 / 240 - s / 132))))
    shifted = F.log(x) - 0.5 / x - series
    return shifted - sum(1 / (value + step) for step in range(_SHIFT))
