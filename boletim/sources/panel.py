"""The loaded panel table, as a Parquet folder or a catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boletim.schema import PANEL_COLUMNS


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin an input with fewer splits than cores over all cores.

    Meant for inputs whose rows are expensive to process one by one (raw
    extract lines to decode, JSON payloads to parse): a small table stored as one Parquet row group
    is one split, so every line would be decoded by a single task.  Large
    inputs have far more splits than cores and pass through unchanged.
    Cheap row work (filters, partial aggregation) gains less than the extra
    shuffle costs, so the panel itself is read as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_parquet_table(spark: SparkSession, path: str) -> DataFrame:
    """Any Parquet file or folder."""
    return spark.read.parquet(path)


def read_extract_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Extract lines stored as Parquet, spread over the cores for decoding."""
    return spread_small_input(spark.read.parquet(path))


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The panel stored as Parquet, columns in table order."""
    return read_parquet_table(spark, path).select(*PANEL_COLUMNS)


def read_panel_table(spark: SparkSession, name: str) -> DataFrame:
    """The panel registered in the catalog, columns in panel order whatever the layout."""
    return spark.read.table(name).select(*PANEL_COLUMNS)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table of a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
