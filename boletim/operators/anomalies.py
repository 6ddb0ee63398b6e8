"""Flags for place-days whose new counts look anomalous against the place's
own recent history.

For each place, the previous ``history`` reports give a trailing mean and
standard deviation of new cases and of new deaths (window functions over
the place, bounded by the calendar).  A day is flagged when a count is
negative (a correction), or when it lies more than ``threshold`` standard
deviations from the trailing mean and differs from it by at least
``min_excess`` (so tiny counts are not flagged for tiny deviations).  Places
with fewer than ``min_history`` earlier reports are judged by sign alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.operators.levels import drop_header_rows, with_report_date

PLACE = ["coduf", "codmun"]


def reporting_anomaly_flags(
    panel: DataFrame, history: int = 14, threshold: float = 4.0, min_excess: int = 10, min_history: int = 7
) -> DataFrame:
    rows = with_report_date(drop_header_rows(panel)).distinct()
    # Of conflicting versions of a place-day the one with the highest totals counts.
    version = F.struct("casosAcumulado", "obitosAcumulado", "casosNovos", "obitosNovos")
    per_day = rows.groupBy(*PLACE, "data", "d").agg(F.max(version).alias("v"))
    per_day = per_day.select(*PLACE, "data", "d", "v.casosNovos", "v.obitosNovos")
    w = Window.partitionBy(*PLACE).orderBy("d").rowsBetween(-history, -1)
    out = per_day
    reasons = []
    for col, label in (("casosNovos", "casos"), ("obitosNovos", "obitos")):
        mean = F.avg(col).over(w)
        std = F.stddev_samp(col).over(w)
        known = F.count(col).over(w) >= min_history
        out = out.withColumn(f"media_{label}", mean).withColumn(f"desvio_{label}", std)
        spread = F.greatest(F.coalesce(F.col(f"desvio_{label}"), F.lit(0.0)), F.lit(1.0))
        z = (F.col(col) - F.col(f"media_{label}")) / spread
        out = out.withColumn(f"z_{label}", F.when(known, z))
        excess = F.abs(F.col(col) - F.col(f"media_{label}")) >= min_excess
        reasons.append(F.when(F.col(col) < 0, F.lit(f"{label}_negativos")))
        reasons.append(
            F.when((F.abs(F.col(f"z_{label}")) > threshold) & excess, F.lit(f"{label}_atipicos"))
        )
    flagged = out.withColumn("motivos", F.array_compact(F.array(*reasons)))
    return flagged.where(F.size("motivos") > 0).select(
        *PLACE,
        "data",
        "casosNovos",
        F.round("media_casos", 2).alias("media_casos"),
        F.round("z_casos", 2).alias("z_casos"),
        "obitosNovos",
        F.round("media_obitos", 2).alias("media_obitos"),
        F.round("z_obitos", 2).alias("z_obitos"),
        F.array_join("motivos", ",").alias("motivos"),
    )
