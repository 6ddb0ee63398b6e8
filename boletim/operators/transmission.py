"""Effective reproduction number of each state over time.

The estimate follows the renewal equation with a discretised serial
interval (Cori et al., 2013): the infectiousness on day t is
``sum_k w_k * I_{t-k}``, and over a trailing window of ``window`` days the
posterior of R under a Gamma(a, b) prior is Gamma with shape
``a + sum I`` and rate ``1/b + sum infectiousness``.  Lags and window sums are
window functions over one state's daily series, so everything stays in
Spark.  The 95% interval uses the Wilson-Hilferty approximation of Gamma
quantiles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.operators.series import state_daily_new_cases

# Serial interval of COVID-19: gamma distribution with mean 4.7 days and
# standard deviation 2.9 days (Nishiura, Linton and Akhmetzhanov, 2020).
SERIAL_INTERVAL_MEAN = 4.7
SERIAL_INTERVAL_SD = 2.9
# Gamma prior of R: shape 1, scale 5 (the default of Cori et al.).
PRIOR_SHAPE = 1.0
PRIOR_SCALE = 5.0
Z_95 = 1.959963984540054


def serial_interval_weight(
    gap: Column, mean: float = SERIAL_INTERVAL_MEAN, sd: float = SERIAL_INTERVAL_SD
) -> Column:
    """Gamma density ``gap`` days after infection, normalised to sum to one over all days."""
    shape = (mean / sd) ** 2
    scale = sd * sd / mean
    total = sum(k ** (shape - 1) * math.exp(-k / scale) for k in range(1, 1000))
    return F.pow(gap, F.lit(shape - 1)) * F.exp(-gap / F.lit(scale)) / F.lit(total)


def _gamma_quantile(shape, scale, z):
    """Wilson-Hilferty approximation of a Gamma quantile."""
    c = F.lit(1.0) / (F.lit(9.0) * shape)
    return shape * scale * F.pow(F.lit(1.0) - c + F.lit(z) * F.sqrt(c), 3)


def reproduction_number_estimate(panel: DataFrame, window: int = 7) -> DataFrame:
    daily = state_daily_new_cases(panel).withColumn("day", F.unix_date("d"))
    # Corrections make some daily counts negative; incidence cannot be.
    daily = daily.withColumn("incid", F.greatest(F.coalesce("casos_novos", F.lit(0)), F.lit(0)))
    earlier = Window.partitionBy("coduf").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    wide = daily.withColumn("_before", F.collect_list(F.struct("day", "incid")).over(earlier))
    wide = wide.withColumn(
        "infecciosidade",
        F.aggregate(
            "_before",
            F.lit(0.0),
            lambda total, past: total + past["incid"] * serial_interval_weight(F.col("day") - past["day"]),
        ),
    ).drop("_before")
    span = Window.partitionBy("coduf").orderBy("day").rangeBetween(-(window - 1), 0)
    wide = wide.withColumn("soma_casos", F.sum("incid").over(span)).withColumn(
        "soma_infec", F.sum("infecciosidade").over(span)
    )
    shape = F.lit(PRIOR_SHAPE) + F.col("soma_casos")
    scale = F.lit(1.0) / (F.lit(1.0 / PRIOR_SCALE) + F.col("soma_infec"))
    enough = F.col("soma_infec") > 0
    return wide.select(
        "coduf",
        "data",
        F.col("casos_novos").cast("bigint").alias("casos_novos"),
        F.round("infecciosidade", 4).alias("infecciosidade"),
        F.when(enough, F.round(shape * scale, 4)).alias("rt"),
        F.when(enough, F.round(_gamma_quantile(shape, scale, -Z_95), 4)).alias("rt_inferior"),
        F.when(enough, F.round(_gamma_quantile(shape, scale, Z_95), 4)).alias("rt_superior"),
    )
