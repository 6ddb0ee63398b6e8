"""Ranked reports on one report date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.rates import incidence, mortality
from boletim.operators.levels import is_municipal, is_state, on_date


def state_mortality_ranking(panel: DataFrame, as_of: str, top: int = 10) -> DataFrame:
    """States by mortality on the report date; ties share a rank, so the
    report may hold more than ``top`` rows.

    The input is one row per state and day, so the unpartitioned rank window
    sees at most the states of one date.
    """
    rows = on_date(panel.where(is_state()), as_of).distinct()
    rows = rows.withColumn("mortalidade", mortality()).where(F.col("mortalidade").isNotNull())
    w = Window.orderBy(F.col("mortalidade").desc())
    ranked = rows.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        "rank", "coduf", "estado", "regiao", "obitosAcumulado", "populacaoTCU2019", "mortalidade"
    )


def municipality_incidence_top(
    panel: DataFrame, as_of: str, top: int = 100, min_population: int = 10000
) -> DataFrame:
    """The ``top`` municipalities by incidence among those of at least
    ``min_population`` people.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    so no full sort or shuffle of the candidates happens; the rank is then
    numbered over the ``top`` rows only.
    """
    rows = on_date(panel.where(is_municipal()), as_of).where(
        (F.col("populacaoTCU2019") >= min_population) & F.col("casosAcumulado").isNotNull()
    )
    rows = rows.distinct().withColumn("incidencia", incidence())
    order = [F.col("incidencia").desc(), F.col("codmun").asc(), F.col("casosAcumulado").desc()]
    best = rows.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "codmun",
        "municipio",
        "estado",
        "populacaoTCU2019",
        "casosAcumulado",
        "incidencia",
    )
