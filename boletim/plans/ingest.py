"""Loading extract lines into the main panel table.

The ingest reads the raw lines once, decodes them by position, drops the
header rows wherever they occur and writes a partitioned columnar table.
The raw files are never modified: header removal happens in flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.config import HEADER_MARK, state_root
from boletim.functions.dates import parse_report_date
from boletim.functions.decode import string_field, with_line_parts
from boletim.schema import INT_COLUMNS, PANEL_COLUMNS, STORED_COLUMNS, BY_MUNICIPALITY_COLUMNS
from boletim.sinks.tables import (
    append_table,
    clustered_for_write,
    create_database,
    create_partitioned_table,
    overwrite_table,
)
from boletim.sources.extracts import (
    municipality_rows,
    read_extract_files,
    scan_extracts,
    stored_rows,
)

DEFAULT_MAIN_TABLE = "covid.mainCovid"
DATABASE_COMMENT = "Daily public-health surveillance panel"

INT_STRICT = r"^[+-]?[0-9]+\z"
FIELD_COUNT = len(PANEL_COLUMNS)


def ingest_panel_files(
    spark: SparkSession,
    lines: DataFrame,
    table: str = DEFAULT_MAIN_TABLE,
    fmt: str = "orc",
) -> DataFrame:
    """Load every extract line into the main table, partitioned by state code.

    Creates the database and the table when absent; a re-run replaces the
    table contents, since the input is the full history.  Rows are
    rebalanced by state code, so each task writes few partition folders and
    a large state is split over several tasks.
    """
    database = table.split(".")[0] if "." in table else None
    if database:
        create_database(spark, database, DATABASE_COMMENT)
    create_partitioned_table(spark, table, STORED_COLUMNS, "coduf", fmt)
    rows = clustered_for_write(stored_rows(lines), "coduf", ["codmun", "data"])
    overwrite_table(rows.select(*STORED_COLUMNS), table)
    return spark.table(table)


def append_panel_lines(spark: SparkSession, lines: DataFrame, table: str = DEFAULT_MAIN_TABLE) -> DataFrame:
    """Append extract lines to an existing main table; the files it holds stay as they are.

    Nothing is merged: a line delivered twice is there twice, until a release upsert or a
    deduplication run.
    """
    rows = clustered_for_write(stored_rows(lines), "coduf", ["codmun", "data"])
    append_table(rows.select(*spark.table(table).columns), table)
    return spark.table(table)


def ingest_by_municipality(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    fmt: str = "orc",
) -> DataFrame:
    """Load extract lines into a table partitioned by municipality code, dates typed.

    NULL codes (state and national rows) go to the default partition.
    Rebalancing by code keeps each municipality's rows in one or a few
    tasks, so a partition folder gets few files, not one per task.
    """
    database = table.split(".")[0] if "." in table else None
    if database:
        create_database(spark, database, DATABASE_COMMENT)
    create_partitioned_table(
        spark, table, BY_MUNICIPALITY_COLUMNS, "codmun", fmt, column_types={"data": "date"}
    )
    rows = clustered_for_write(municipality_rows(lines), "codmun", ["data"])
    overwrite_table(rows.select(*BY_MUNICIPALITY_COLUMNS), table)
    return spark.table(table)


def load_staging(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Append every line of the files under a path or glob to a managed staging
    table, typed by position, header lines included as a text table holds them.

    The files are read in place and left as they are; loading the same files
    twice appends them twice, as a bulk load does.
    """
    rows = scan_extracts(read_extract_files(spark, path))
    rows.write.mode("append").saveAsTable(table)
    return spark.table(table)


def ingest_audit_per_file(lines: DataFrame) -> DataFrame:
    """Per file: lines read, headers, blank lines, malformed lines and rows loaded."""
    parts = with_line_parts(lines)
    first = F.get(F.col("_fields"), 0)
    header = first == F.lit(HEADER_MARK)
    blank = F.col("_clean") == F.lit("")
    malformed = ~header & ~blank & (F.size("_fields") != FIELD_COUNT)
    first_value = string_field(first)
    loaded = first_value.isNotNull() & (first_value != F.lit(HEADER_MARK))
    return parts.groupBy("file_name").agg(
        F.count("*").alias("linhas"),
        F.count(F.when(header, 1)).alias("cabecalhos"),
        F.count(F.when(blank, 1)).alias("vazias"),
        F.count(F.when(malformed, 1)).alias("malformadas"),
        F.count(F.when(loaded, 1)).alias("carregadas"),
    )


def append_load_log(spark: SparkSession, audit: DataFrame, table: str) -> None:
    """Append audit rows to a load log table, creating it when absent."""
    if not spark.catalog.tableExists(table):
        audit.limit(0).write.saveAsTable(table)
    append_table(audit, table)


def line_failure(parts: DataFrame) -> F.Column:
    """The first failing check of a non-header line, or NULL when it passes."""
    fields = F.col("_fields")
    int_positions = [PANEL_COLUMNS.index(c) for c in INT_COLUMNS]
    bad_int = F.lit(False)
    for i in int_positions:
        f = F.get(fields, i)
        empty = (f == F.lit("")) | (f == F.lit("\\N"))
        good = f.rlike(INT_STRICT) & f.try_cast("int").isNotNull()
        bad_int = bad_int | ~(empty | good)
    date_text = F.get(fields, PANEL_COLUMNS.index("data"))
    bad_date = parse_report_date(date_text).isNull()
    return (
        F.when(F.col("_clean") == F.lit(""), F.lit("blank"))
        .when(F.size(fields) != FIELD_COUNT, F.lit("field_count"))
        .when(bad_int, F.lit("bad_int"))
        .when(bad_date, F.lit("bad_date"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with ``reason``: NULL when the line passes every check."""
    parts = with_line_parts(lines)
    not_header = F.get(F.col("_fields"), 0) != F.lit(HEADER_MARK)
    parts = parts.where(not_header)
    return parts.withColumn("reason", line_failure(parts)).drop("_clean", "_fields")


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every malformed non-header line with the first check it failed."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def validated_ingest(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    quarantine_table: str,
    fmt: str = "orc",
) -> DataFrame:
    """Write failing lines to a quarantine table and load only passing lines.

    The classification is checkpointed once so both writes read the same
    result without decoding the lines twice.
    """
    state_root(spark)
    classified = classify_lines(lines).checkpoint()
    bad = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    bad.write.mode("overwrite").saveAsTable(quarantine_table)
    good = classified.where(F.col("reason").isNull()).select("file_name", "line_no", "line")
    return ingest_panel_files(spark, good, table, fmt)


def state_report_partitions(lines: DataFrame) -> DataFrame:
    """The state-code partitions an ingest writes, with their row counts."""
    rows = stored_rows(lines)
    counts = rows.groupBy("coduf").agg(F.count("*").alias("row_count"))
    name = F.concat(
        F.lit("coduf="),
        F.coalesce(F.col("coduf").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")),
    )
    return counts.select("coduf", name.alias("partition_name"), "row_count")
