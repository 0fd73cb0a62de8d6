"""Tail probabilities of the t, F and chi-squared distributions.

Tests reduce a whole table to a handful of sufficient statistics on Spark;
only those reduced rows pass through these helpers (as Arrow-batched pandas
UDFs), so the per-row Python cost is a few calls per test, never per record.
The numerics are the standard continued-fraction and series expansions of the
regularised incomplete beta and gamma functions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

PRECISION = 1e-15


def continued_fraction(terms: Iterator[tuple[float, float]], scale: float) -> float:
    """Value of n1 / (d1 + n2 / (d2 + ...)) from its (n, d) pairs.

    Successive convergents are compared until they agree. The number of steps needed
    grows with the square root of the parameters, for which ``scale`` stands; a
    fraction that takes far longer raises an error instead of returning a rough value.
    """
    over, under = (1.0, 0.0), (0.0, 1.0)
    value = math.nan
    for numerator, denominator in islice(terms, 1000 + int(100 * math.sqrt(scale))):
        over = over[1], denominator * over[1] + numerator * over[0]
        under = under[1], denominator * under[1] + numerator * under[0]
        if under[1]:
            latest = over[1] / under[1]
            if abs(latest - value) <= PRECISION * abs(latest):
                return latest
            value = latest
            # Only ratios count, so both rows are kept near one.
            over = over[0] / under[1], latest
            under = under[0] / under[1], 1.0
    raise ArithmeticError("continued fraction doesn't converge")


def _beta_terms(a: float, b: float, x: float) -> Iterator[tuple[float, float]]:
    yield 1.0, 1.0
    for m in count():
        yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
        yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0


def _gamma_terms(a: float, x: float) -> Iterator[tuple[float, float]]:
    yield 1.0, x + 1 - a
    for m in count(1):
        yield m * (a - m), x + 2 * m + 1 - a


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b)."""
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)
    if x > (a + 1) / (a + b + 2):
        # The fraction converges fast below the mean only.
        return 1.0 - regularized_beta(b, a, 1.0 - x) if 1.0 - x > 0.0 else 1.0
    weight = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return math.exp(weight) / a * continued_fraction(_beta_terms(a, b, x), a + b)


def upper_gamma(a: float, x: float) -> float:
    """Q(a, x), the regularised upper incomplete gamma function."""
    if x <= 0.0:
        return 1.0
    weight = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x > a + 1:
        return weight * continued_fraction(_gamma_terms(a, x), a + x)
    # Below the mean the lower function's power series has falling terms throughout.
    total = term = 1 / a
    for step in count(1):
        term *= x / (a + step)
        total += term
        if term <= PRECISION * total:
            return max(0.0, 1.0 - weight * total)


def t_two_sided(t: float, dof: float) -> float:
    if t is None or dof is None or not np.isfinite(dof) or dof <= 0 or (isinstance(t, float) and math.isnan(t)):
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def f_upper(f: float, d1: float, d2: float) -> float:
    if f is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0
    return regularized_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_upper(x: float, dof: float) -> float:
    if x is None or math.isnan(x) or dof <= 0:
        return float("nan")
    if math.isinf(x):
        return 0.0
    return upper_gamma(dof / 2.0, max(x, 0.0) / 2.0)


def _apply(fn, *series: pd.Series) -> pd.Series:
    out = []
    for vals in zip(*series):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
            out.append(None)
        else:
            r = fn(*[float(v) for v in vals])
            out.append(None if math.isnan(r) else r)
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def t_two_sided_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Two-sided p-value of Student's t."""
    return _apply(t_two_sided, t, dof)


@F.pandas_udf(DoubleType())
def f_upper_p(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    """Upper-tail p-value of the F distribution."""
    return _apply(f_upper, f, d1, d2)


@F.pandas_udf(DoubleType())
def chi2_upper_p(x: pd.Series, dof: pd.Series) -> pd.Series:
    """Upper-tail p-value of the chi-squared distribution."""
    return _apply(chi2_upper, x, dof)
