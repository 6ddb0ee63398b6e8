"""Near-duplicate vectors: random-hyperplane signs in several tables, then exact cosines.

Two vectors fall on the same side of a random hyperplane the likelier the smaller their
angle.  Sixteen signs are a table's key; vectors that share a key in any of 48 tables
are compared.  At a cosine of exactly 0.9 a pair shares one with probability 0.985, at
0.95 with 0.9999.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm.components import connected_components

TABLES, SIGNS = 48, 16
THRESHOLD = 0.9
BLOCK, CHUNK = 1024, 4096
_LINKS = "id long, links long, least long"


def table_keys(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The 16-bit key of each table; null for vectors that have no direction."""
    planes: dict[int, np.ndarray] = {}
    for batch in vectors:
        out = []
        for vector in batch:
            v = np.array(vector.as_py() or [], np.float64)
            if not len(v) or not np.isfinite(v).all() or not v.any():
                out.append(None)
                continue
            if len(v) not in planes:
                planes[len(v)] = np.random.default_rng(11).standard_normal((len(v), TABLES * SIGNS))
            bits = (v / np.abs(v).max() @ planes[len(v)] > 0).reshape(TABLES, SIGNS)
            out.append((bits @ (1 << np.arange(SIGNS))).astype("<u2").tobytes())
        yield pa.array(out, pa.binary())


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each bucket; rows come sorted by bucket."""
    held: pa.Table | None = None
    for batch in batches:
        held = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
        if len(held) < CHUNK:
            continue
        buckets = held["bucket"].to_numpy()
        end = int(np.searchsorted(buckets != buckets[-1], False)) if buckets[0] == buckets[-1] else int(np.flatnonzero(buckets != buckets[-1])[-1]) + 1
        if end:
            yield _compare(held.slice(0, end))
            held = held.slice(end)
    if held is not None and len(held):
        yield _compare(held)


def _compare(rows: pa.Table) -> pa.RecordBatch:
    bucket, ids, table, own, copies = (rows[c].to_numpy() for c in ("bucket", "id", "table", "own", "copies"))
    within = rows["within"].to_numpy()
    codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), "<u2").reshape(len(ids), TABLES)
    lists = rows["embedding"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    vectors = np.zeros((len(ids), sizes.max()))
    vectors[np.arange(sizes.max()) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for lag in range(1, len(ids)):
        at = np.flatnonzero(bucket[lag:] == bucket[:-lag])
        if not len(at):
            break
        at = at[(within[at] | (own[at] != own[at + lag])) & (sizes[at] == sizes[at + lag])]
        at = at[np.einsum("ij,ij->i", vectors[at], vectors[at + lag]) >= THRESHOLD]
        # A pair counts in the first table that brings it together.
        earlier = (codes[at] == codes[at + lag]) & (np.arange(TABLES) < table[at, None])
        at = at[~earlier.any(axis=1)]
        found_a.append(at)
        found_b.append(at + lag)
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        if (least == before).all():
            break
    keep = links > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(links[keep].astype(np.int64)), pa.array(least[keep])], ["id", "links", "least"])


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors whose cosine is at least 0.9 and group them over links.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Returns one row for each row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest vec_id
    reachable) and ``kept``.  Vectors that are null, zero or hold null or non-finite components
    link with nothing, and neither do vectors of different lengths; a null vec_id is kept, without
    a component.  Rows that repeat a vec_id count as vectors of their own.
    """
    read = vectors.select("vec_id", "embedding").withColumn("codes", F.arrow_udf(table_keys, "binary")("embedding")).checkpoint()
    usable = read.where("codes is not null and vec_id is not null")
    # Equal vectors are one class, whose copies are counted and never paired.
    classes = (
        usable.groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("codes").alias("codes"))
        .checkpoint()
    )
    entries = classes.select("id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(TABLES - 1)), lambda t: F.substring("codes", t * 2 + 1, F.lit(2)))).alias("table", "code"))
    counts = entries.groupBy("table", "code").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (
        entries.join(counts, ["table", "code"])
        .withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "id",
            "table",
            "own",
            F.xxhash64("table", "code", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
            (F.col("own") == F.col("other")).alias("same"),
        )
    )
    # In a bucket of two blocks both of them are there only to meet each other.
    dealt = dealt.withColumn("within", F.col("same")).drop("same").join(classes, "id")
    links = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_links, _LINKS).checkpoint()
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(totals, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("embedding").alias("same_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )
    able = F.col("codes").isNotNull() & F.col("vec_id").isNotNull()
    found = read.join(known, able & (F.col("embedding") == F.col("same_embedding")), "left")
    component = F.coalesce("component", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
