"""Tail probabilities of the chi-square and Student t distributions.

Spark SQL has no distribution functions, so the regularized incomplete gamma
and beta functions are evaluated here (series and Lentz continued fractions).
They are applied through Arrow-batched pandas UDFs to *aggregated* rows only
(one row per test), never to input rows.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Ship this module's code with the UDFs, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 100000


def _gamma_p_series(a: float, x: float) -> float:
    """Lower regularized incomplete gamma P(a, x) by its power series."""
    term = 1.0 / a
    total = term
    ap = a
    for _ in range(_MAX_ITER):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    else:
        raise ArithmeticError(f"the tail probability did not converge at {x}")
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_q_fraction(a: float, x: float) -> float:
    """Upper regularized incomplete gamma Q(a, x) by its continued fraction."""
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < _TINY:
            d = _TINY
        c = b + an / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    else:
        raise ArithmeticError(f"the tail probability did not converge at {x}")
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def gamma_q(a: float, x: float) -> float:
    """Upper regularized incomplete gamma function Q(a, x)."""
    if a <= 0 or x < 0 or math.isnan(a) or math.isnan(x):
        return float("nan")
    if x == 0:
        return 1.0
    if math.isinf(x):
        return 0.0
    if x < a + 1.0:
        return 1.0 - _gamma_p_series(a, x)
    return _gamma_q_fraction(a, x)


def chi2_sf(statistic: float | None, dof: float | None) -> float | None:
    """Upper tail P(X >= statistic) for X ~ chi-square(dof); None if undefined."""
    if statistic is None or dof is None:
        return None
    if math.isnan(statistic) or math.isnan(dof) or dof <= 0:
        return None
    if statistic <= 0:
        return 1.0
    return gamma_q(dof / 2.0, statistic / 2.0)


def _beta_fraction(a: float, b: float, x: float) -> float:
    qab = a + b
    qap = a + 1.0
    qam = a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    if abs(d) < _TINY:
        d = _TINY
    d = 1.0 / d
    h = d
    for m in range(1, _MAX_ITER):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        if abs(d) < _TINY:
            d = _TINY
        c = 1.0 + aa / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        if abs(d) < _TINY:
            d = _TINY
        c = 1.0 + aa / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    else:
        raise ArithmeticError(f"the tail probability did not converge at {x}")
    return h


def beta_inc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
        + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, dof: float | None) -> float | None:
    """Two-sided P(|T| >= |t|) for T ~ Student t(dof); None if undefined."""
    if t is None or dof is None:
        return None
    if math.isnan(t) or math.isnan(dof) or dof <= 0:
        return None
    if math.isinf(t):
        return 0.0
    x = dof / (dof + t * t)
    return beta_inc(dof / 2.0, 0.5, x)


def _nullable(v) -> float | None:
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except TypeError:
        pass
    return float(v)


@pandas_udf(DoubleType())
def _chi2_sf_udf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [chi2_sf(_nullable(s), _nullable(d)) for s, d in zip(statistic, dof)],
        dtype="float64",
    )


@pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [t_two_sided_p(_nullable(a), _nullable(d)) for a, d in zip(t, dof)],
        dtype="float64",
    )


def chi2_sf_col(statistic: Column, dof: Column) -> Column:
    """Chi-square upper tail as a column (NULL when dof <= 0 or inputs NULL)."""
    return _chi2_sf_udf(statistic.cast("double"), dof.cast("double"))


def t_two_sided_p_col(t: Column, dof: Column) -> Column:
    """Two-sided Student t p-value as a column (NULL when undefined)."""
    return _t_two_sided_udf(t.cast("double"), dof.cast("double"))
