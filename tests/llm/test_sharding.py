"""Sharding by the weighted hash tree, on rows made up for the tests."""

import uuid
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boletim.llm.sharding import document_shards, shard_of, write_shards


def placed(spark, *trees, keys=20_000):
    rows = spark.range(keys).select(*[shard_of(F.xxhash64("id"), t).alias(f"s{k}") for k, t in enumerate(trees)])
    return [tuple(r) for r in rows.collect()]


def test_a_new_shard_takes_documents_only_into_itself(spark):
    trees = [[1.0] * n for n in range(1, 14)]
    rows = placed(spark, *trees)
    for n in range(1, 13):
        moved = [(r[n - 1], r[n]) for r in rows if r[n - 1] != r[n]]
        assert {new for _, new in moved} == {n}
        assert len(moved) == pytest.approx(len(rows) / (n + 1), rel=0.1)
        assert {old for old, _ in moved} == set(range(n))


def test_parts_follow_weights_and_only_the_changed_shard_moves_documents(spark):
    weights = [1.0, 0.5, 1.0, 0.25, 1.0, 1.0]
    heavier, lighter = [*weights], [*weights]
    heavier[1], lighter[4] = 0.9, 0.3
    rows = placed(spark, weights, heavier, lighter)
    parts = Counter(r[0] for r in rows)
    for shard, weight in enumerate(weights):
        assert parts[shard] / len(rows) == pytest.approx(weight / sum(weights), rel=0.12)
    assert {new for old, new, _ in rows if old != new} == {1}
    assert {old for old, _, new in rows if old != new} == {4}


@pytest.mark.parametrize("weights", [[], [1.0, 0.0], [2.0]])
def test_weights_are_checked(weights):
    with pytest.raises(ValueError):
        shard_of(F.lit(1), weights)


def folder(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"


def test_shards_hold_every_row_in_gapless_slots(spark):
    texts = ["", None, "été " * 30_000, *(f"text {k % 40}" for k in range(900))]
    rows = [(k, t, -1, "x", -1) for k, t in enumerate(texts)] + [(5, "again", 0, "", 0)] * 3
    rows += [(None, f"no id {k}", 0, "", 0) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long, file string, slot long").repartition(7)
    found = write_shards(docs, folder(spark), [1.0] * 5).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r[0], r[1]) for r in rows)
    assert len({r.shard for r in found if r.doc_id == 5}) == 1
    assert len({r.shard for r in found if r.doc_id is None}) == 5
    for shard in range(5):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and slots


def test_an_empty_table_gives_no_rows(spark):
    assert write_shards(spark.createDataFrame([], "doc_id long, text string"), folder(spark)).count() == 0


def test_documents_table(spark, small_dir):
    found = document_shards(spark, small_dir).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert len(found) == len(texts)
    for r in found:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 8) and 0 <= r.shard < 8
