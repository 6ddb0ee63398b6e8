"""Approximate aggregates for large panels.

Sketches keep a fixed-size buffer per group, merge map-side and never
gather a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.functions.rates import safe_divide
from boletim.operators.levels import is_municipal, on_date

# Base-2 logarithm of the distinct sketch's slots; small counts stay exact.
DISTINCT_SLOTS = 14
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_municipalities(panel: DataFrame, slots: int = DISTINCT_SLOTS) -> DataFrame:
    """Estimated distinct reporting municipalities per state over the whole panel."""
    rows = panel.where(is_municipal() & F.col("coduf").isNotNull())
    return rows.groupBy("coduf").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("codmun", slots)).cast("double").alias("municipios_aprox")
    )


def approx_incidence_quantiles(
    panel: DataFrame, as_of: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median and 90th percentile of unrounded municipal incidence per state."""
    rows = on_date(panel.where(is_municipal() & F.col("coduf").isNotNull()), as_of).distinct()
    rows = rows.withColumn(
        "inc", safe_divide("casosAcumulado", "populacaoTCU2019") * F.lit(100000.0)
    ).where(F.col("inc").isNotNull())
    q = F.percentile_approx("inc", [0.5, 0.9], accuracy)
    out = rows.groupBy("coduf").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("coduf", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_districts(panel: DataFrame, share: float = 0.01) -> DataFrame:
    """Health districts holding at least ``share`` of all positive new municipal cases.

    District totals are summed with map-side combining, so each task keeps one partial sum per
    district it sees.  The totals are exact, which is within any error bound.
    """
    rows = panel.where(is_municipal() & F.col("codRegiaoSaude").isNotNull()).distinct()
    positive = F.when(F.col("casosNovos") > 0, F.col("casosNovos").cast("bigint"))
    totals = rows.groupBy("codRegiaoSaude").agg(F.coalesce(F.sum(positive), F.lit(0)).alias("t"))
    grand = totals.agg(F.coalesce(F.sum("t"), F.lit(0)).cast("double")).scalar()
    heavy = totals.where(F.col("t") >= grand * share)
    return heavy.select("codRegiaoSaude", F.col("t").cast("double").alias("casos_aprox"))
