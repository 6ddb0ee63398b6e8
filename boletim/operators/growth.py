"""Growth of state curves: week-over-week change and doubling time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.functions.rates import rate
from boletim.operators.levels import is_state, with_report_date


def _state_window(panel: DataFrame, as_of: str, days: int) -> DataFrame:
    """Distinct state rows dated within ``days`` days ending on ``as_of``, with
    ``x`` the day offset from ``as_of`` (0 on it, negative before)."""
    rows = with_report_date(panel.where(is_state()).distinct())
    x = F.datediff("d", F.lit(as_of).cast("date"))
    return rows.withColumn("x", x).where((F.col("x") >= -(days - 1)) & (F.col("x") <= 0))


def weekly_growth_per_state(panel: DataFrame, as_of: str) -> DataFrame:
    """New cases in the seven days ending on ``as_of`` against the seven before."""
    rows = _state_window(panel, as_of, 14)
    current = F.col("x") >= -6
    zero = F.lit(0).cast("bigint")
    out = rows.groupBy("coduf").agg(
        F.coalesce(F.sum(F.when(current, F.col("casosNovos"))), zero).alias("semana_atual"),
        F.coalesce(F.sum(F.when(~current, F.col("casosNovos"))), zero).alias("semana_anterior"),
    )
    change = F.col("semana_atual") - F.col("semana_anterior")
    return out.select(
        "coduf", "semana_atual", "semana_anterior", rate(change, "semana_anterior", 100).alias("variacao")
    )


def doubling_time_per_state(panel: DataFrame, as_of: str, days: int = 14) -> DataFrame:
    """Doubling time of cumulative cases from a least-squares fit of log cases
    on days, over ``days`` days ending on ``as_of``."""
    rows = _state_window(panel, as_of, days)
    point = F.col("casosAcumulado") > 0
    y = F.when(point, F.log(F.col("casosAcumulado").cast("double")))
    out = rows.groupBy("coduf").agg(
        F.count(F.when(point, 1)).cast("int").alias("pontos"),
        F.regr_slope(y, F.when(point, F.col("x").cast("double"))).alias("slope"),
    )
    slope = F.when(F.col("pontos") >= 2, F.col("slope"))
    doubling = F.when((F.col("pontos") >= 7) & (slope > 0), F.log(F.lit(2.0)) / slope)
    return out.select("coduf", "pontos", slope.alias("slope"), doubling.alias("dias_duplicacao"))
