"""Grouping states by the shape of their epidemic curves.

Each state's curve is its weekly new cases divided by its total, so states
of different sizes with the same dynamics look alike.  The curves are
gathered into one vector per state and clustered with Spark ML's k-means.
The number of weeks is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.dates import week_start
from boletim.operators.levels import is_state, with_report_date

CLUSTERS = 4
SEED = 42


def weekly_shares(panel: DataFrame) -> DataFrame:
    """(coduf, week_start, share): a state's weekly new cases over its total."""
    rows = with_report_date(panel.where(is_state()).distinct())
    weekly = rows.groupBy("coduf", week_start("d").alias("week_start")).agg(
        F.sum(F.greatest(F.coalesce("casosNovos", F.lit(0)), F.lit(0))).alias("casos")
    )
    total = F.sum("casos").over(Window.partitionBy("coduf"))
    return weekly.withColumn("total", total).select(
        "coduf",
        "week_start",
        F.when(F.col("total") > 0, F.col("casos") / F.col("total")).otherwise(F.lit(0.0)).alias("share"),
    )


def curve_clustering_states(panel: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    # A row per state and week, however large the panel; kept, since k-means reads its input many times.
    shares = weekly_shares(panel).persist()
    first, last = shares.agg(F.min("week_start"), F.max("week_start")).first()
    weeks = F.sequence(F.lit(first), F.lit(last), F.expr("interval 7 days"))
    curves = shares.groupBy("coduf").agg(
        F.map_from_entries(F.collect_list(F.struct("week_start", "share"))).alias("curve"),
        F.max(F.struct("share", "week_start")).alias("p"),
    )
    curve = F.transform(weeks, lambda week: F.coalesce(F.try_element_at("curve", week), F.lit(0.0)))
    features = curves.select("coduf", "p", array_to_vector(curve).alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features").fit(features)
    return model.transform(features).select(
        "coduf",
        F.col("prediction").cast("int").alias("grupo"),
        F.col("p.week_start").alias("semana_pico"),
        F.round("p.share", 4).alias("fracao_pico"),
    )
