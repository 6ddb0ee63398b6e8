"""One clean, consistent row per place and day out of the panel as it was loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.config import HEADER_MARK
from boletim.functions.dates import epi_week, parse_report_date
from boletim.schema import PANEL_COLUMNS

COUNTS = [
    "casosAcumulado",
    "casosNovos",
    "obitosAcumulado",
    "obitosNovos",
    "Recuperadosnovos",
    "emAcompanhamentoNovos",
]
PLACE_FACTS = [
    "regiao",
    "estado",
    "municipio",
    "coduf",
    "codRegiaoSaude",
    "nomeRegiaoSaude",
    "populacaoTCU2019",
    "interior_metropolitana",
]


def rejection() -> Column:
    """Why a row cannot be placed: its date, its codes or a name without a code; NULL if it can."""
    named = F.col("codmun").isNull() & (F.col("municipio") != F.lit(""))
    return (
        F.when(parse_report_date("data").isNull(), F.lit("bad_date"))
        .when(F.col("coduf").isNull() & F.col("codmun").isNull(), F.lit("no_place"))
        .when(named, F.lit("name_without_code"))
    )


def rejected_rows(panel: DataFrame) -> DataFrame:
    """The rows that curation leaves out, unchanged, with the ``reason``; header lines are dropped."""
    rows = panel.where(~F.col("regiao").eqNullSafe(F.lit(HEADER_MARK)))
    return rows.withColumn("reason", rejection()).where(F.col("reason").isNotNull())


def curated_panel(panel: DataFrame) -> DataFrame:
    """One row per place and day, with the panel's columns.

    A place is its municipality code or, above that level, its state code.  Each count is the
    greatest reported for the day.  What describes the place (names, codes, population) is its most
    frequent value over the distinct rows of all dates, ties to the least.  Curating the result
    again changes nothing.
    """
    rows = panel.where(~F.col("regiao").eqNullSafe(F.lit(HEADER_MARK)) & rejection().isNull())
    # The state code is part of the key only where there is no municipality code.
    above = F.when(F.col("codmun").isNull(), F.col("coduf"))
    rows = rows.select(*PANEL_COLUMNS).distinct().withColumn("_place", F.struct("codmun", above.alias("above")))
    days = rows.groupBy("_place", "data").agg(*[F.max(c).alias(c) for c in COUNTS])
    known = rows.withColumn("populacaoTCU2019", F.when(F.col("populacaoTCU2019") > 0, F.col("populacaoTCU2019")))
    places = known.groupBy("_place").agg(*[F.mode(c, deterministic=True).alias(c) for c in PLACE_FACTS])
    joined = days.join(places, "_place").withColumn("codmun", F.col("_place.codmun"))
    return joined.withColumn("semanaEpi", epi_week(parse_report_date("data"))).select(*PANEL_COLUMNS)
