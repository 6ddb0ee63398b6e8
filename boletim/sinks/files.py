"""Parquet folders and the console."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, single_file: bool = False,
                  partition_by: str | None = None, mode: str = "overwrite") -> None:
    """Write Snappy Parquet; ``overwrite`` replaces only this folder.

    ``single_file`` shuffles the (small) result into one task rather than
    narrowing the whole upstream plan with ``coalesce(1)``.
    """
    if single_file:
        df = df.repartition(1)
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def show(df: DataFrame, rows: int = 20) -> None:
    """Print the first rows as a text grid, values not truncated."""
    df.show(rows, truncate=False)
