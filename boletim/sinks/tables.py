"""Catalog databases and tables, and safe ways to replace their contents.

Tables are Spark datasource tables (``USING orc`` or ``USING parquet``), so
they work with the session's own catalog; Hive support is not needed.
"""

from __future__ import annotations

import json
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.config import state_root
from boletim.schema import PANEL_SCHEMA

# Folder name of the partition of NULL keys.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Size that a compaction aims at for a file.
FILE_BYTES = 128 * 1024 * 1024
# Columns that searches name most, and whose values a file keeps a Bloom filter of.
SEARCHED_COLUMNS = ["codmun"]
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def check_name(name: str) -> str:
    """A table or database name, validated before it goes into SQL text."""
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, comment: str | None = None,
                    location: str | None = None) -> None:
    """Create a database if it does not exist."""
    sql = f"CREATE DATABASE IF NOT EXISTS {check_name(name)}"
    if comment:
        sql += f" COMMENT {_quote(comment)}"
    if location:
        sql += f" LOCATION {_quote(location)}"
    spark.sql(sql)


def run_database(spark: SparkSession) -> str:
    """A new database for the tables of one run, stored under the state root."""
    name = f"run_{uuid.uuid4().hex[:12]}"
    create_database(spark, name, location=f"{state_root(spark)}/{name}")
    return name


def column_ddl(columns: list[str]) -> str:
    """Column definitions of panel columns, in the given order."""
    types = {f.name: f.dataType.simpleString() for f in PANEL_SCHEMA.fields}
    return ", ".join(f"`{c}` {types[c].upper()}" for c in columns)


def create_partitioned_table(
    spark: SparkSession,
    name: str,
    columns: list[str],
    partition_by: str,
    fmt: str = "orc",
    comment: str | None = None,
    column_types: dict[str, str] | None = None,
) -> None:
    """Declare a partitioned, Snappy-compressed columnar table if absent.

    ORC tables also ask for row-group indexes, so that filters on sorted columns skip
    stripes, and for Bloom filters, so that a search for one municipality skips what holds
    others even where appended files are not sorted.
    """
    types = {f.name: f.dataType.simpleString() for f in PANEL_SCHEMA.fields}
    types.update(column_types or {})
    cols = ", ".join(f"`{c}` {types[c].upper()}" for c in columns)
    options = "compression 'snappy'"
    searched = [c for c in SEARCHED_COLUMNS if c in columns and c != partition_by]
    if fmt == "orc":
        options += ", 'orc.create.index' 'true'"
    if fmt == "orc" and searched:
        options += f", 'orc.bloom.filter.columns' '{','.join(searched)}'"
    sql = (
        f"CREATE TABLE IF NOT EXISTS {check_name(name)} ({cols}) USING {fmt} "
        f"OPTIONS ({options}) PARTITIONED BY (`{partition_by}`)"
    )
    if comment:
        sql += f" COMMENT {_quote(comment)}"
    spark.sql(sql)


def create_external_text_table(spark: SparkSession, name: str, location: str) -> None:
    """Register a folder of text files as a table of lines, without copying them."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {check_name(name)} (value STRING) USING text "
        f"OPTIONS (lineSep '\\n') LOCATION {_quote(location)}"
    )


def clustered_for_write(df: DataFrame, partition_by: str, cluster_by: list[str]) -> DataFrame:
    """Group rows by the partition key before a partitioned write.

    The ``rebalance`` hint shuffles rows by the partition key, and adaptive
    execution then splits a value holding a large share of the rows over
    several tasks and merges small ones, so each task writes one or a few
    partition folders (no file per task and folder) and no task gets a hot
    value whole.  Unlike range partitioning it needs no sampling pass over
    the input.  Sorting within tasks gives tight min/max statistics on the
    cluster keys.
    """
    keys = [partition_by, *cluster_by]
    return df.hint("rebalance", partition_by).sortWithinPartitions(*keys)


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace all contents of a table by position (static overwrite)."""
    df.write.insertInto(check_name(name), overwrite=True)


def append_table(df: DataFrame, name: str) -> None:
    df.write.insertInto(check_name(name), overwrite=False)


def save_table(df: DataFrame, name: str, single_file: bool = False) -> None:
    """Overwrite a managed table in the session's default format.

    ``single_file`` shuffles the result into one task; unlike
    ``coalesce(1)`` it leaves the upstream scan parallel.
    """
    if single_file:
        df = df.repartition(1)
    df.write.mode("overwrite").saveAsTable(check_name(name))


def describe_table(spark: SparkSession, name: str) -> dict:
    """Location, partition columns and more of a table, as the catalog holds them."""
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {check_name(name)} AS JSON").first()[0])


def partition_values(spark: SparkSession, name: str) -> dict[str | None, str]:
    """The values of a table's only partition column and their folders' names, from the catalog alone."""
    folders = [r[0] for r in partition_names(spark, name).collect()]
    values = [unquote(f.partition("=")[2]) for f in folders]
    return {None if v == NULL_PARTITION else v: f for v, f in zip(values, folders, strict=True)}


def in_partitions(table: DataFrame, key: str, values: list) -> DataFrame:
    """The rows of some partitions; Spark reads no file of the others."""
    wanted = F.col(key).isin([v for v in values if v is not None])
    return table.where(wanted | F.col(key).isNull() if None in values else wanted)


def _written_aside(spark: SparkSession, name: str, rows: DataFrame, folder: str) -> dict[str | None, str]:
    """Write rows to a new folder in the table's own format and layout; returns their partitions."""
    staging = f"{name}__aside_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {staging} LIKE {name} LOCATION {_quote(folder)}")
    try:
        append_table(rows.select(*spark.table(name).columns), staging)
        return partition_values(spark, staging) if describe_table(spark, name).get("partition_columns") else {}
    finally:
        spark.sql(f"DROP TABLE {staging}")  # the catalog entry only: a table with its own location keeps its files


def switch_contents(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Replace all rows of an unpartitioned table; ``rows`` may read the table.

    The new files are complete before the catalog points the table at them, so a reader finds either
    the old or the new rows, and a failed run changes nothing.
    """
    root = re.sub("__v[0-9a-f]{8}$", "", describe_table(spark, name)["location"].rstrip("/"))
    folder = f"{root}__v{uuid.uuid4().hex[:8]}"
    _written_aside(spark, name, rows, folder)
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(folder)}")


def switch_partitions(spark: SparkSession, name: str, rows: DataFrame, touched: list) -> None:
    """Replace the ``touched`` partitions of a table by ``rows``, which may read the table.

    All new files are written aside, below the table's folder, before the catalog points the first
    partition at them.  Each partition switches at once: a reader finds its old or its new rows, never
    none or both.  Other partitions keep their files.  The files that are no longer used stay for
    readers that began earlier, until a retention job removes them.
    """
    if not touched:
        return
    detail = describe_table(spark, name)
    (key,) = detail["partition_columns"]
    folder = f"{detail['location'].rstrip('/')}/_rewritten/{uuid.uuid4().hex[:12]}"
    known = partition_values(spark, name)
    written = _written_aside(spark, name, rows, folder)
    values = [None if v is None else str(v) for v in touched]
    if extra := set(written) - set(values):
        raise ValueError(f"rows of partitions that were not to be touched: {sorted(map(str, extra))}")
    for value in values:
        spec = f"PARTITION (`{key}` = {'NULL' if value is None else _quote(value)})"
        # A partition left without rows points at a folder that doesn't exist, which reads as empty.
        place = _quote(f"{folder}/{written.get(value, 'empty')}")
        if value in known:
            spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION {place}")
        elif value in written:
            spark.sql(f"ALTER TABLE {name} ADD {spec} LOCATION {place}")


def rewrite_where(spark: SparkSession, name: str, changed: DataFrame, transform, cluster_by: list[str] | None = None) -> DataFrame:
    """Apply ``transform`` to the partitions in which ``changed`` has rows, and to those only.

    ``changed`` are rows of the table, or new ones, that tell what to rewrite.  Without
    ``cluster_by`` the rows are written as ``transform`` deals them out and sorts them.
    """
    table = spark.table(check_name(name))
    keys = describe_table(spark, name).get("partition_columns")
    if not keys:
        switch_contents(spark, name, transform(table))
        return spark.table(name)
    touched = [r[0] for r in changed.select(keys[0]).distinct().collect()]
    rows = transform(in_partitions(table, keys[0], touched))
    if cluster_by is not None:
        rows = clustered_for_write(rows, keys[0], cluster_by)
    switch_partitions(spark, name, rows, touched)
    return spark.table(name)


def overwrite_filtered(spark: SparkSession, name: str, keep, cluster_by: list[str] = ()) -> DataFrame:
    """Remove the rows that do not match ``keep`` (a Column) from a table."""
    keep = F.coalesce(keep, F.lit(False))
    return rewrite_where(spark, name, spark.table(check_name(name)).where(~keep), lambda rows: rows.where(keep), cluster_by)


def compact_table(spark: SparkSession, name: str, sort_by: list[str], file_bytes: int = FILE_BYTES) -> DataFrame:
    """Gather the rows of partitions made up of many small files into few sorted ones.

    A partition counts as such with more than twice the files its size calls for, and one more.
    The rows are dealt out by ranges of ``sort_by``, so a search for one of its values skips most
    files and most of the others' contents.  Nothing else changes, and a second run finds nothing to do.
    """
    (key,) = describe_table(spark, name)["partition_columns"]
    table = spark.table(name)
    file = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    sizes = table.select(key, file.alias("file")).distinct().groupBy(key)
    sizes = sizes.agg(F.count("*").alias("files"), F.sum("file.size").alias("bytes"))
    many = sizes.where(F.col("files") > 2 * F.ceil(F.col("bytes") / file_bytes) + 1).collect()
    touched = [r[key] for r in many]
    # A range holds about one file's bytes, so a partition meets two more ranges than it fills at most.
    ranges = 1 + sum(r["bytes"] for r in many) // file_bytes
    rows = in_partitions(table, key, touched).repartitionByRange(ranges, key, *sort_by)
    switch_partitions(spark, name, rows.sortWithinPartitions(key, *sort_by), touched)
    return spark.table(name)


def partition_names(spark: SparkSession, name: str) -> DataFrame:
    """The partitions of a table, one ``partition`` string per row."""
    return spark.sql(f"SHOW PARTITIONS {check_name(name)}")
