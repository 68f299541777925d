"""Exact rates, safe ratios and the few numeric helpers that Spark lacks."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_pct(numerator, denominator) -> Column:
    """``100 * a / b`` rounded half away from zero to 2 places, NULL when ``b`` is 0 or NULL.

    Computed in integer arithmetic on counts so that no binary rounding error can move a
    half-way value: ``sign * ((20000 * |a| + |b|) div (2 * |b|)) / 100``.
    """
    a = _col(numerator).cast("long")
    b = _col(denominator).cast("long")
    sign = F.when((a < 0) != (b < 0), F.lit(-1)).otherwise(F.lit(1))
    x = F.abs(a) * 20000 + F.abs(b)
    y = F.abs(b) * 2
    return F.when(b != 0, sign * F.call_function("div", x, F.when(y != 0, y)) / F.lit(100.0))


def safe_ratio(numerator, denominator) -> Column:
    """``a / b`` as a double, NULL when ``b`` is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both are non-NULL.

    NULL for fewer than two such rows or a zero variance (Spark's ``corr`` would raise there).
    """
    x, y = _col(x), _col(y)
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def erfc_approx(x) -> Column:
    """Complementary error function for x >= 0 (Abramowitz and Stegun 7.1.26, error below 1.5e-7)."""
    x = _col(x)
    t = 1.0 / (1.0 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return poly * F.exp(-x * x)


def comb(n: int, k: int) -> int:
    """Binomial coefficient as an exact integer, for literal probabilities."""
    return math.comb(n, k)
