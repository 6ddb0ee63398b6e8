"""Municipal rates steadied towards their state's where the population is small."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.rates import PER_100K, mortality
from boletim.operators.levels import on_date


def smoothed_municipal_mortality(panel: DataFrame, as_of: str) -> DataFrame:
    """Plain and smoothed mortality of every municipality on one report date.

    An empirical Bayes estimate: the less a state's municipalities differ beyond chance, and the
    fewer people a municipality has, the closer its rate moves to the state's.
    """
    rows = on_date(panel.where("coduf is not null and codmun is not null"), as_of)
    places = rows.groupBy("coduf", "codmun").agg(
        F.max("obitosAcumulado").alias("o"), F.max("populacaoTCU2019").alias("populacao")
    )
    places = places.where("o is not null and populacao > 0").select(
        "coduf", "codmun", F.when(F.col("o") > 0, F.col("o")).otherwise(0).alias("obitos"), "populacao"
    )
    state = Window.partitionBy("coduf")
    people, own = F.sum("populacao").over(state), F.col("obitos") / F.col("populacao")
    rated = places.withColumn("own", own).withColumn("m", F.sum("obitos").over(state) / people)
    spread = F.sum(F.col("populacao") * F.pow(F.col("own") - F.col("m"), 2)).over(state) / people
    beyond_chance = F.greatest(spread - F.col("m") * F.count("*").over(state) / people, F.lit(0.0))
    rated = rated.withColumn("a", beyond_chance)
    weight = F.when(F.col("m") > 0, F.col("a") / (F.col("a") + F.col("m") / F.col("populacao"))).otherwise(0.0)
    return rated.withColumn("w", weight).select(
        "coduf",
        "codmun",
        "obitos",
        "populacao",
        mortality("obitos", "populacao").alias("mortalidade"),
        (PER_100K * (F.col("w") * F.col("own") + (1 - F.col("w")) * F.col("m"))).alias("mortalidade_suavizada"),
    )
