"""Publishing ``value`` columns to message topics.

With broker addresses the rows go to Kafka through Spark's Kafka connector
(``org.apache.spark:spark-sql-kafka-0-10`` on the classpath).  Without
them, a folder takes the place of the topic: each publish appends one
Parquet file set with the Kafka envelope's ``key``, ``value`` and ``topic``
columns, which :func:`boletim.sources.topics.read_topic_dump` reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_write_options(servers: str, topic: str) -> dict[str, str]:
    """Options of a Kafka writer to one topic."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def as_messages(values: DataFrame, topic: str, key: str | None = None) -> DataFrame:
    """Kafka envelope rows: binary ``value``, optional binary ``key``, ``topic``."""
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return values.select(
        key_col.alias("key"), F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic")
    )


def publish(values: DataFrame, topic: str, servers: str | None = None,
            folder: str | None = None, key: str | None = None) -> None:
    """Publish each row's ``value`` as one message (keyless unless ``key`` is given)."""
    messages = as_messages(values, topic, key)
    if servers:
        messages.write.format("kafka").options(**kafka_write_options(servers, topic)).save()
    elif folder:
        messages.write.mode("append").parquet(folder)
    else:
        raise ValueError("publish needs broker addresses or a folder")
