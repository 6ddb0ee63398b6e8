"""Streams resume after a stop without losing or repeating records."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from boletim.sinks.tables import run_database
from boletim.streaming.runner import merge_rows, state_on_disk

LIBRARY_SQL = "boletim/streaming"


def split_topic(src: str, folder, parts: int) -> list:
    """Write the topic table as ``parts`` Parquet files, in offset order."""
    table = pq.read_table(src).sort_by([("partition", "ascending"), ("offset", "ascending")])
    folder.mkdir(parents=True, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = folder / f"part-{i:03d}.parquet"
        paths.append((path, table.slice(i * size, size)))
    return paths


def arrive(paths, upto):
    for path, chunk in paths[:upto]:
        if not path.exists():
            pq.write_table(chunk, path)


def sql(name: str) -> str:
    from pathlib import Path

    root = Path(__file__).resolve().parent.parent / LIBRARY_SQL
    return (root / f"{name}.sql").read_text(encoding="utf-8")


@pytest.fixture()
def topic_files(tmp_path, odd_dir):
    return split_topic(f"{odd_dir}/topic_messages.parquet", tmp_path / "topic", 4)


def files_by_part(spark, table):
    from pyspark.sql import functions as F

    found = {}
    for part, file in spark.table(table).select("part", F.col("_metadata.file_path")).distinct().collect():
        found.setdefault(part, set()).add(file)
    return found


def test_a_replayed_batch_changes_nothing_and_a_small_one_rewrites_its_parts_only(spark, tmp_path):
    from pyspark.sql import functions as F

    table = f"{run_database(spark)}.merged"
    empty = spark.createDataFrame([], "k int, m struct<n:int>")
    empty.withColumn("part", F.lit("")).write.partitionBy("part").saveAsTable(table)
    part = F.pmod("k", F.lit(4)).cast("string")
    rows = spark.createDataFrame([(k, (n,)) for k in (*range(8), None) for n in (1, 3, 2)], "k int, m struct<n:int>")
    merge_rows(rows, table, ["k"], part)
    once = sorted((r.k if r.k is not None else -1, r.m.n) for r in spark.table(table).collect())
    merge_rows(rows, table, ["k"], part)
    assert once == sorted((r.k if r.k is not None else -1, r.m.n) for r in spark.table(table).collect())
    assert once == [(k, 3) for k in range(-1, 8)]
    before = files_by_part(spark, table)
    merge_rows(spark.createDataFrame([(5, (9,)), (9, (0,))], "k int, m struct<n:int>"), table, ["k"], part)
    after = files_by_part(spark, table)
    assert {p for p in after if after[p] != before[p]} == {"1"}
    assert {r.k: r.m.n for r in spark.table(table).where("part = '1'").collect()} == {1: 3, 5: 9, 9: 0}


def test_state_store_setting_is_put_back(spark):
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    with state_on_disk(spark):
        assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
