"""Place-days on which the panel table, the extract files and the message topic disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.functions.dates import parse_report_date
from boletim.operators.levels import drop_header_rows
from boletim.operators.releases import KEY, newest_per_key

STORES = {"tabela": "na_tabela", "extratos": "nos_extratos", "topico": "no_topico"}


def panel_store_reconciliation(panel: DataFrame, release_rows: DataFrame, topic_rows: DataFrame) -> DataFrame:
    """Every place-day that a store lacks or for which two stores have other cumulative counts.

    ``release_rows`` are decoded extract lines, ``topic_rows`` the topic's newest row per place-day.
    The three stores meet in one aggregation by place-day, without a join.  It also takes the
    greatest counts of the table's repeated rows, so the table is shuffled once.  Dates are grouped
    as dates, which take less room than their text.
    """
    counts = ["casosAcumulado", "obitosAcumulado"]
    newest = newest_per_key(release_rows.select(*KEY, *counts, "release", "file_name", "line_no"))
    stores = enumerate((drop_header_rows(panel), newest, topic_rows))
    rows = reduce(DataFrame.unionByName, [f.select(*KEY, *counts, F.lit(i).alias("store")) for i, f in stores])
    rows = rows.where(parse_report_date("data").isNotNull()).withColumn("data", F.col("data").try_cast("date"))
    in_table, in_extracts, in_topic = (F.col("store") == i for i in range(len(STORES)))
    merged = rows.groupBy(*KEY).agg(
        F.max(in_table).alias("_in_table"),
        *[F.max(F.when(in_table, F.col(c))).alias(c) for c in counts],
        F.max(F.when(in_extracts, F.struct(*counts))).alias("extratos"),
        F.max(F.when(in_topic, F.struct(*counts))).alias("topico"),
    )
    merged = merged.withColumn("tabela", F.when(F.col("_in_table"), F.struct(*counts)))
    agree = F.col("tabela").eqNullSafe(F.col("extratos")) & F.col("tabela").eqNullSafe(F.col("topico"))
    return merged.where(~agree).select(
        "coduf",
        "codmun",
        F.col("data").cast("string").alias("data"),
        *[F.col(s).isNotNull().alias(name) for s, name in STORES.items()],
        *[F.col(f"{s}.casosAcumulado").alias(f"casos_{s}") for s in STORES],
        *[F.col(f"{s}.obitosAcumulado").alias(f"obitos_{s}") for s in STORES],
    )
