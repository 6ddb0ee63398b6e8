"""Phases of steady growth or decline in each municipality's epidemic."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.functions.dates import week_start
from boletim.operators.levels import is_municipal, with_report_date

# Ship this module's functions to executors by value, so Python workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTEST, PHASE_COST = 3, 1.0
_PHASES = "array<struct<first:int,weeks:int,growth:double>>"


def best_phases(cases: np.ndarray) -> list[tuple[int, int, float]]:
    """First week, number of weeks and weekly growth factor of each phase.

    Logarithms of weekly cases are fitted by a straight line per phase; the division with the
    least sum of squared errors plus a fixed cost per phase wins.
    """
    n, y = len(cases), np.log1p(cases)
    x = np.arange(n, dtype=float)
    sums = np.concatenate([np.zeros((5, 1)), np.cumsum([x, y, x * x, x * y, y * y], axis=1)], axis=1)
    least, cut, slopes = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1)
    least[0] = 0
    for end in range(SHORTEST, n + 1):
        first = np.arange(end - SHORTEST + 1)
        size = end - first
        sx, sy, sxx, sxy, syy = sums[:, [end]] - sums[:, first]
        slope = (sxy - sx * sy / size) / (sxx - sx * sx / size)
        errors = np.maximum(syy - sy * sy / size - slope * (sxy - sx * sy / size), 0)
        total = least[first] + PHASE_COST + errors
        at = int(total.argmin())
        least[end], cut[end], slopes[end] = total[at], at, slope[at]
    phases, end = [], n if n >= SHORTEST else 0
    while end:
        phases.append((int(cut[end]), int(end - cut[end]), float(np.exp(slopes[end]))))
        end = cut[end]
    return phases[::-1]


def phases_of(cases: pd.Series) -> pd.Series:
    found = [best_phases(np.asarray(c, float)) for c in cases]
    return pd.Series([[dict(zip(("first", "weeks", "growth"), p, strict=True)) for p in f] for f in found])


def epidemic_phases(panel: DataFrame) -> DataFrame:
    """One row per municipality and phase: its first and last Sunday, weeks and growth factor per week.

    Only whole weeks between a municipality's first and last report count.  Missing and negative
    counts are 0, and of conflicting rows the greatest count holds.
    """
    rows = with_report_date(panel.where(is_municipal())).groupBy("codmun", "d").agg(F.max("casosNovos").alias("n"))
    weekly = rows.groupBy("codmun", week_start("d").alias("week")).agg(
        F.sum(F.when(F.col("n") > 0, F.col("n")).otherwise(0)).alias("n"), F.min("d").alias("from"), F.max("d").alias("to")
    )
    places = weekly.groupBy("codmun").agg(
        F.date_add(week_start(F.date_sub(F.min("from"), 1)), 7).alias("start"),
        F.date_sub(week_start(F.date_add(F.max("to"), 1)), 7).alias("stop"),
        F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("by_week"),
    )
    weeks = F.sequence("start", "stop", F.expr("interval 7 days"))
    cases = F.transform(weeks, lambda w: F.coalesce(F.element_at("by_week", w), F.lit(0)).cast("double"))
    phases = places.where("start <= stop").select("codmun", "start", F.explode(F.pandas_udf(phases_of, _PHASES)(cases)).alias("p"))
    first = F.date_add("start", 7 * F.col("p.first"))
    return phases.select(
        "codmun",
        first.alias("inicio"),
        F.date_add(first, 7 * (F.col("p.weeks") - 1)).alias("fim"),
        F.col("p.weeks").alias("semanas"),
        F.col("p.growth").alias("crescimento"),
    )
