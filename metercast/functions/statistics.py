"""Distributions of test statistics."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import exp, sqrt, when

from metercast.functions.numbers import total

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-12

# Enough terms for each series below to reach double precision on its side of x = 1.
_TERMS = range(1, 6)


def kolmogorov_p_value(x: Column) -> Column:
    """Compute the asymptotic p-value of a two-sample Kolmogorov-Smirnov test.

    The p-value is ``2 * sum((-1)^(j-1) * exp(-2 * j^2 * x))``, where ``x = D^2 * n * m / (n + m)``.
    That series converges slowly for small x, where its theta-function dual is used instead.
    """
    direct = total(exp(x * (-2 * j * j)) * (2 * (-1) ** (j - 1)) for j in _TERMS)
    dual = total(exp(-((2 * j - 1) ** 2) * math.pi**2 / 8 / x) for j in _TERMS)
    return (
        when(x == 0, 1.0)
        .when(x < 1, 1 - sqrt(2 * math.pi / x) * dual)
        .when(direct < MIN_P_VALUE, 0.0)
        .otherwise(direct)
    )
