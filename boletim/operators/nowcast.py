"""Nowcasting report dates whose panel messages are still arriving.

A message reports one place on one date; its delay is the number of whole
days between the end of that date (midnight UTC) and its producer time.
Only municipal messages count, since the levels above repeat their cases.
Dates old enough to be complete give the delay distribution: the share of
a date's place reports that arrive within d days.  A recent date, seen
``now`` with at most D days of delay possible, has received about
``cdf(D)`` of its reports, so its final count is estimated as
``observed / cdf(D)``.  ``now`` is the latest producer time in the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.config import PANEL_TOPIC
from boletim.functions.dates import parse_report_date
from boletim.streaming.topic_jobs import decode_panel_messages

DAY_MICROS = 86_400_000_000


def first_arrivals(messages: DataFrame) -> DataFrame:
    """Per place-day: its first arrival delay in days and its newest counts."""
    decoded = decode_panel_messages(messages.where(F.col("topic") == F.lit(PANEL_TOPIC)))
    decoded = decoded.where("is_object and codmun is not null").withColumn("d", parse_report_date("data")).where(
        F.col("d").isNotNull()
    )
    end = (F.unix_date("d").cast("bigint") + 1) * F.lit(DAY_MICROS)
    delay = F.floor((F.unix_micros("timestamp") - end) / F.lit(DAY_MICROS))
    decoded = decoded.withColumn("atraso", F.greatest(delay, F.lit(0)))
    newest = F.struct("timestamp", "partition", "offset", "casosNovos", "obitosNovos")
    return decoded.groupBy("coduf", "codmun", "data", "d").agg(
        F.min("atraso").alias("atraso"), F.max(newest).alias("m")
    )


def nowcast_late_reports(messages: DataFrame) -> DataFrame:
    """Estimated final counts of every date that reports can still reach.

    A date is complete once the longest delay in the topic has passed.
    """
    now_micros = messages.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    if now_micros is None:
        now_micros = 0
    arrivals = first_arrivals(messages)
    possible = F.floor((F.lit(now_micros) - (F.unix_date("d").cast("bigint") + 1) * F.lit(DAY_MICROS)) / F.lit(DAY_MICROS))
    arrivals = arrivals.withColumn("possivel", possible)
    longest = arrivals.agg(F.max("atraso")).first()[0] or 0
    complete = arrivals.where(F.col("possivel") >= longest)
    # A delay that no report had keeps the completeness of the day before.
    days = messages.sparkSession.range(longest + 1).select(F.col("id").alias("atraso"), F.lit(0).alias("n"))
    seen = complete.select(F.col("atraso").cast("bigint").alias("atraso"), F.lit(1).alias("n"))
    by_delay = days.unionByName(seen).groupBy("atraso").agg(F.sum("n").alias("n"))
    cumulative = Window.orderBy("atraso").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    # One row per delay day, up to the longest delay.
    cdf = by_delay.select(
        F.col("atraso").cast("int").alias("possivel_cap"),
        (F.sum("n").over(cumulative) / F.sum("n").over(everything)).alias("completude"),
    )
    per_date = arrivals.groupBy("data", "d", "possivel").agg(
        F.count("*").alias("relatos"),
        F.sum("m.casosNovos").cast("bigint").alias("casos_novos"),
        F.sum("m.obitosNovos").cast("bigint").alias("obitos_novos"),
    )
    recent = per_date.where((F.col("possivel") < longest) & (F.col("possivel") >= 0))
    recent = recent.withColumn("possivel_cap", F.col("possivel").cast("int"))
    joined = recent.join(F.broadcast(cdf), "possivel_cap", "left")
    share = F.when(F.col("completude") > 0, F.col("completude")).otherwise(F.lit(1.0))
    return joined.select(
        "data",
        F.col("possivel").cast("int").alias("dias_desde_data"),
        "relatos",
        "casos_novos",
        "obitos_novos",
        F.round(share, 4).alias("completude"),
        F.round(F.col("relatos") / share, 1).alias("relatos_previstos"),
        F.round(F.col("casos_novos") / share, 1).alias("casos_previstos"),
        F.round(F.col("obitos_novos") / share, 1).alias("obitos_previstos"),
    )
