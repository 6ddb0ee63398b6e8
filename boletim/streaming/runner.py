"""Running streams with exactly-once, replay-safe outputs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boletim.sinks.tables import check_name, rewrite_where

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTS = 16


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB on the executors' disks, not on the heap."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def hashed(*keys: str) -> Column:
    """One of a fixed number of parts, by a hash of the keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("string")


def merge_rows(rows: DataFrame, table: str, keys: list[str], part: Column) -> None:
    """Merge rows into a table that holds one row for each key, the one with the greatest ``m``.

    Only the parts that the rows touch are written again, each switched in at once.  Merging the
    same rows again changes nothing, so a batch that is replayed after a failure does no harm.
    """
    greatest = F.max("m").alias("m")
    new = rows.groupBy(*keys, part.alias("part")).agg(greatest).persist()
    try:
        rewrite_where(
            new.sparkSession, table, new, lambda old: old.unionByName(new).groupBy(*keys, "part").agg(greatest), keys
        )
    finally:
        new.unpersist()


def start_merge_stream(
    stream: DataFrame,
    table: str,
    keys: list[str],
    checkpoint: str,
    part: Column | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging a stream of ``keys`` and ``m`` into a catalog table, created when absent.

    The table is partitioned by ``part``, by default a hash of the keys.  A part that new messages
    rarely touch, such as a month gone by, keeps the cost of a batch independent of history.
    """
    part = hashed(*keys) if part is None else part
    if not stream.sparkSession.catalog.tableExists(check_name(table)):
        empty = stream.sparkSession.createDataFrame([], stream.select(*keys, "m").schema)
        empty.withColumn("part", part).write.partitionBy("part").saveAsTable(table)
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: merge_rows(batch, table, keys, part))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(stream.sparkSession):
        return writer.start()


def start_append_stream(
    stream: DataFrame,
    folder: str,
    checkpoint: str,
    available_now: bool = True,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Start an append stream into a Parquet file sink.

    The file sink's metadata log commits each batch whole: readers of the
    folder see only committed batches.
    """
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", folder)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(stream.sparkSession):
        return writer.start()


def wait(query: StreamingQuery) -> None:
    """Block until an available-now stream has processed everything, re-raising failures."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
