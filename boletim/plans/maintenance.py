"""In-place maintenance of the panel table.

Only partitions with something to change are written again.  Their new files are
complete before the catalog points the table at them, so readers find the old or the new rows
at any time, and a run that fails changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.config import state_root
from boletim.functions.dates import parse_report_date
from boletim.functions.decode import release_stamp
from boletim.operators.levels import not_header
from boletim.operators.quality import panel_quality_profile
from boletim.operators.releases import merge_winners, newest_per_key, newest_release_on
from boletim.plans.reports import state_report_history
from boletim.schema import PANEL_COLUMNS
from boletim.sinks.tables import (
    check_name,
    clustered_for_write,
    compact_table,
    describe_table,
    in_partitions,
    overwrite_filtered,
    partition_values,
    rewrite_where,
    switch_partitions,
)
from boletim.sources.extracts import dated_release_rows, panel_rows_from_lines

# Order of rows within a state's files.
FILE_ORDER = ["codmun", "data"]


def purge_header_rows(spark: SparkSession, table: str) -> DataFrame:
    """Remove header rows from the partitions that hold any."""
    return overwrite_filtered(spark, table, not_header(), FILE_ORDER)


def dedupe_table(spark: SparkSession, table: str) -> DataFrame:
    """Leave one of each repeated row, in the partitions that repeat any; a second run changes nothing.

    Partitions with repeats are found by the rows' hashes.  Different rows of equal hash only cause a
    rewrite that changes nothing, since the rewrite compares whole rows.  It deals them out once, by
    ranges of place and day, so that equal rows meet where they are written.
    """
    rows = spark.table(check_name(table))
    keys = describe_table(spark, table).get("partition_columns") or []
    repeated = rows.groupBy(*keys, F.xxhash64(*rows.columns).alias("_hash")).count().where("count > 1")
    order = [*keys, *FILE_ORDER]
    return rewrite_where(spark, table, repeated, lambda part: part.repartitionByRange(*order).distinct().sortWithinPartitions(*order))


def compact_main_table(spark: SparkSession, table: str) -> DataFrame:
    """Gather each state's rows into few files sorted by municipality and date."""
    return compact_table(spark, table, FILE_ORDER)


def write_profile(panel: DataFrame, table: str) -> DataFrame:
    """Write the column profile of ``table``'s rows, given as ``panel``, next to it as ``<table>_profile``."""
    target = f"{check_name(table)}_profile"
    panel_quality_profile(panel.select(*PANEL_COLUMNS)).write.mode("overwrite").saveAsTable(target)
    return panel.sparkSession.table(target)


def profile_table(spark: SparkSession, table: str) -> DataFrame:
    """Profile a stored panel table; see :func:`write_profile`."""
    return write_profile(spark.table(check_name(table)), table)


def upsert_release(spark: SparkSession, table: str, lines: DataFrame) -> DataFrame:
    """Merge decoded extract lines into a panel table, newest line per place-day.

    Only the states that the lines carry are written again; the others keep their files.  A
    repeated run with the same lines gives the same rows.
    """
    state_root(spark)
    winners = newest_per_key(dated_release_rows(lines)).checkpoint()
    return rewrite_where(spark, table, winners, lambda rows: merge_winners(rows, winners))


def save_by_date(rows: DataFrame, table: str, date: str, cluster_by: list[str]) -> DataFrame:
    """Store rows partitioned by the report date in the text column ``date``; returns them as stored.

    The partition column ``dia`` is a copy of the text where it is a date, so that odd texts, and
    the difference between an empty one and NULL, stay in the rows.
    """
    day = F.when(parse_report_date(date).isNotNull(), F.col(date))
    dated = clustered_for_write(rows.withColumn("dia", day), "dia", cluster_by)
    dated.write.mode("overwrite").partitionBy("dia").saveAsTable(check_name(table))
    return rows.sparkSession.table(table).select(*rows.columns)


def latest_stored_date(spark: SparkSession, table: str) -> str | None:
    """The latest report date of a table partitioned by date, without reading its rows.

    The catalog lists the partitions; only one that lost all its rows costs a look into the next.
    """
    (key,) = describe_table(spark, table)["partition_columns"]
    days = sorted((v for v in partition_values(spark, table) if v is not None), reverse=True)
    return next((day for day in days if not in_partitions(spark.table(table), key, [day]).isEmpty()), None)


def replace_report_date_partition(
    spark: SparkSession, table: str, lines: DataFrame, dia: str
) -> DataFrame:
    """Replace the rows of ``dia`` in a date-partitioned panel table by that day's lines of the newest release.

    The day's partition switches at once; other partitions keep their files.  Without a line of
    that day the table stays as it is.
    """
    datetime.date.fromisoformat(dia)
    decoded = panel_rows_from_lines(lines, keep=("file_name",)).withColumn(
        "release", release_stamp("file_name")
    )
    newest = newest_release_on(decoded, dia)
    if newest is not None:
        (key,) = describe_table(spark, table)["partition_columns"]
        fresh = decoded.where((F.col("data") == F.lit(dia)) & (F.col("release") == F.lit(newest)))
        switch_partitions(spark, table, fresh.withColumn(key, F.lit(dia)), [dia])
    return spark.table(table)


def save_state_report_history(spark: SparkSession, panel: DataFrame, table: str) -> DataFrame:
    """Store the state report of every date in a table partitioned by report date."""
    return save_by_date(state_report_history(panel), table, "atualizacao", ["regiao", "estado"])
