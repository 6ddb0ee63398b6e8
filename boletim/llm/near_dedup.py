"""Near-duplicate documents: a Hamming join of MinHash signatures over several indexes.

A document's signature holds one value for each of 40 hash functions, the least hash
of its word shingles.  Two signatures differ in about as large a part of their values
as the two sets differ.  The signature is cut into eight chunks of five values.  If two
signatures differ in at most 15 values, some chunk has at most one difference
(pigeonhole), so leaving out each value of a chunk in turn gives 40 keys of which
the two documents share one at least.  Pairs found so are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm.components import connected_components
from boletim.llm.housekeeping import drop_old_shuffles, tidy
from boletim.llm.words import WordHashes, gram_hashes, mix, space_words

SHINGLE = 5
CHUNKS, CHUNK = 8, 5
SIGNATURE = CHUNKS * CHUNK
BLOCK, BLOCK_SHINGLES = 2048, 500_000

_FACTORS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)
_PROFILE = "n_shingles long, set_key binary, signature binary"


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles; of all its words if fewer."""
    words = hashes.of(space_words(text))
    return np.unique(gram_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least value of each hash function over the shingles, as 32-bit numbers."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = _FACTORS[:, None] * shingles[start : start + 4096]
        np.minimum(least, part.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype("<u4")


@tidy
def shingle_profile(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size, identity and signature of each text's shingle set."""
    hashes = WordHashes()
    for batch in texts:
        sizes, keys, signatures = [], [], []
        for text in batch:
            shingles = shingle_set(text.as_py(), hashes)
            sizes.append(len(shingles))
            ranks = np.arange(1, len(shingles) + 1, dtype=np.uint64)
            sums = (shingles.sum(dtype=np.uint64), mix(shingles + ranks).sum(dtype=np.uint64))
            keys.append(np.array(sums, np.uint64).tobytes())
            signatures.append(signature(shingles).tobytes())
        yield pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
            ["n_shingles", "set_key", "signature"],
        )


@tidy
def are_near(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Whether two texts share at least three quarters of their shingles."""
    hashes = WordHashes()
    for a, b in pairs:
        out, last, one = [], None, None
        for x, y in zip(a, b, strict=True):
            x = x.as_py()
            if one is None or x != last:
                last, one = x, shingle_set(x, hashes)
            other = shingle_set(y.as_py(), hashes)
            common = len(np.intersect1d(one, other, assume_unique=True))
            out.append(100 * common >= 75 * (len(one) + len(other) - common))
        yield pa.array(out, pa.bool_())


def index_keys(signature_column: str) -> Column:
    """The keys under which a signature is filed: each chunk without each of its values."""
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK):
            parts = [
                F.substring(signature_column, 4 * (chunk * CHUNK + k) + 1, 4)
                for k in range(CHUNK)
                if k != left_out
            ]
            keys.append(F.xxhash64(F.lit(chunk * CHUNK + left_out), *parts))
    return F.array(*keys)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that share three quarters of their word shingles.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    doc_id reachable over links) and ``kept`` (doc_id = component_id).  Texts that are
    null or hold no words link with nothing; a null doc_id gives a null component_id and
    is kept, since nothing can stand for it.  Rows that repeat a doc_id each keep their
    row and share the component.
    """
    docs = docs.select("doc_id", "text")
    profiles = (
        docs.withColumn("p", F.arrow_udf(shingle_profile, _PROFILE)("text")).select("doc_id", "p.*").checkpoint()
    )
    # Equal sets are one class from here on: copies cost nothing beyond this aggregation.
    classes = (
        profiles.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("size"))
        .checkpoint()
    )
    filed = classes.select("id", "size", F.explode(index_keys("signature")).alias("key"))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("size") / BLOCK_SHINGLES))
    shared = filed.groupBy("key").agg(F.count("*").alias("n"), blocks.cast("int").alias("blocks")).where("n > 1")
    members = filed.drop("size").join(shared, "key").checkpoint()
    # Only the texts of documents that meet another are read again; the rest move once.
    wanted = members.select("id").distinct()
    texts = docs.join(wanted, F.col("doc_id") == F.col("id"), "left_semi").checkpoint()
    drop_old_shuffles(docs.sparkSession)

    # First every member against one centre of its bucket: the text that meets most others,
    # which in a group of edited copies is the one nearest to their origin.  Large groups join
    # up here at a cost in proportion to their size.
    reach = members.groupBy("id").agg(F.sum("n").alias("reach"))
    centres = members.join(reach, "id").groupBy("key").agg(F.max(F.struct("reach", "id"))["id"].alias("centre"))
    to_centre = (
        members.join(centres, "key")
        .where("id <> centre")
        .select(F.col("centre").alias("a"), F.col("id").alias("b"))
        .distinct()
    )
    stars = _confirmed(to_centre, texts).checkpoint()
    drop_old_shuffles(docs.sparkSession)

    # Then what is still apart in one bucket.  Buckets with the same members count once.
    groups = connected_components(stars)
    labelled = members.join(groups, members.id == groups.node, "left").select(
        "key", "id", "n", "blocks", F.coalesce("component", "id").alias("label")
    )
    open_buckets = (
        labelled.where("n > 2")
        .groupBy("key", "n")
        .agg(
            F.min("label").alias("least"),
            F.max("label").alias("most"),
            F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("total"),
            F.bit_xor(F.xxhash64("id", F.lit(1))).alias("parity"),
        )
        .where("least < most")
        .groupBy("n", "total", "parity")
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    links = stars.unionByName(_linked_in_buckets(labelled.join(open_buckets, "key"), texts)).checkpoint()
    drop_old_shuffles(docs.sparkSession)
    groups = connected_components(links)
    belongs = classes.join(groups, classes.id == groups.node, "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id")
    )
    found = profiles.join(belongs, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets meet the threshold."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").where(F.arrow_udf(are_near, "boolean")("text_a", "text_b")).select("a", "b")


def _linked_in_buckets(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between different groups that meet in a bucket, confirmed on the full sets.

    A bucket of many members or shingles is cut into blocks and every two blocks meet in a task
    of their own, so no task holds more than two blocks.
    """
    blocks = F.col("blocks")
    dealt = (
        members.withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "label")
        .join(texts, F.col("id") == F.col("doc_id"))
        .select("key", "i", "j", "id", "label", "text")
    )
    return dealt.groupBy("key", "i", "j").applyInPandas(_links_between, "a long, b long").distinct()


def _links_between(rows: pd.DataFrame) -> pd.DataFrame:
    """One link for each two groups that have any, from a member of the smaller group."""
    hashes = WordHashes()
    sets = [shingle_set(text, hashes) for text in rows["text"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(names), np.int32)
    ids = rows["id"].to_numpy()
    _, groups, members = np.unique(rows["label"].to_numpy(), return_inverse=True, return_counts=True)
    largest = int(members.argmax())
    found = []
    for k in np.flatnonzero(groups != largest):
        own = flat[starts[k] : starts[k] + sizes[k]]
        marked[own] = 1
        common = np.add.reduceat(marked[flat], starts)
        marked[own] = 0
        near = (100 * common >= 75 * (sizes + sizes[k] - common)) & (groups != groups[k])
        for other in np.unique(groups[near], return_index=True)[1]:
            found.append((ids[k], ids[near][other]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
