"""Epidemiological rates.

A rate divides first, as a double, then scales, then rounds half-up to two
decimals.  ``F.round`` on a double rounds the value's shortest decimal text,
so 1/800*100 gives 0.13 and 23/160*100 gives 14.37.  Dividing by zero or by
NULL gives NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PER_100K = 100000
PER_100 = 100


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator, denominator) -> Column:
    """numerator / denominator as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def rate(numerator, denominator, scale: int) -> Column:
    """Divide, scale, then round half-up to two decimals."""
    return F.round(safe_divide(numerator, denominator) * F.lit(float(scale)), 2)


def incidence(cases="casosAcumulado", population="populacaoTCU2019") -> Column:
    """Cumulative cases per 100,000 people."""
    return rate(cases, population, PER_100K)


def mortality(deaths="obitosAcumulado", population="populacaoTCU2019") -> Column:
    """Cumulative deaths per 100,000 people."""
    return rate(deaths, population, PER_100K)


def lethality(deaths="obitosAcumulado", cases="casosAcumulado") -> Column:
    """Deaths per 100 cases (case-fatality rate)."""
    return rate(deaths, cases, PER_100)
