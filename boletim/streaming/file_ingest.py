"""Watching the extract folder and loading each new file as it arrives.

The file source remembers which files it has read in its checkpoint and
never splits a file across micro-batches, and the Parquet file sink commits
each micro-batch whole in its metadata log.  A file is therefore loaded
exactly once, whole or not at all, however often the stream is stopped and
restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boletim.schema import STORED_COLUMNS
from boletim.sources.extracts import stored_rows


def extract_folder_stream(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """New lines of the text files under ``folder`` as they arrive (column ``line``).

    ``files_per_trigger`` caps the files of one micro-batch; by default a
    batch takes every file that has arrived.
    """
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(folder).select(F.col("value").alias("line"))


def start_folder_ingest(
    spark: SparkSession,
    folder: str,
    table_folder: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading arriving files into a Parquet table partitioned by coduf."""
    rows = stored_rows(extract_folder_stream(spark, folder, files_per_trigger))
    writer = (
        rows.select(*STORED_COLUMNS)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("compression", "snappy")
        .option("checkpointLocation", checkpoint)
        .option("path", table_folder)
        .partitionBy("coduf")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="1 second")
    return writer.start()


def read_loaded_table(spark: SparkSession, table_folder: str) -> DataFrame:
    """The committed rows of the ingest table, in table column order."""
    return spark.read.parquet(table_folder).select(*STORED_COLUMNS)
