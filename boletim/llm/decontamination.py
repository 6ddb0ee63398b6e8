"""Benchmark decontamination by winnowed fingerprints.

Of every six consecutive five-word grams the one with the least hash is kept.  Any ten
words that a document and an item share then hold a kept gram of both, the same
one.  Fingerprints carry the words around them, so a match is extended without a second
look at either text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm.housekeeping import tidy
from boletim.llm.words import WordHashes, gram_hashes

WINDOW, GRAM = 10, 5
SIDE = WINDOW - GRAM
FILTER_BITS = 22
SALTS = 32
# Separators become spaces and A-Z lower case; other letters and digits stay.
_WORDS = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_GRAMS = "array<struct<gram:long,pos:int,around:binary>>"


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of letters, digits and characters outside ASCII."""
    return text.encode().translate(_WORDS).split() if text else []


def winnowed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the kept grams of a text of at least ten words."""
    grams = gram_hashes(words, GRAM)
    spans = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - GRAM + 1)
    kept = np.unique(spans.argmin(axis=1) + np.arange(len(spans)))
    return kept, grams[kept]


def _around(words: np.ndarray, kept: np.ndarray) -> np.ndarray:
    padded = np.concatenate([np.zeros(SIDE, np.uint64), words, np.zeros(SIDE, np.uint64)])
    return padded[kept[:, None] + np.arange(GRAM + 2 * SIDE)]


def item_grams(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprints of items; one of fewer than ten words is a single gram, at position -n."""
    hashes = WordHashes()
    for batch in texts:
        out = []
        for text in batch.to_pylist():
            words = hashes.of(plain_words(text))
            if len(words) >= WINDOW:
                kept, grams = winnowed(words)
                out.append([(int(g), int(p), a.tobytes()) for g, p, a in zip(grams.view(np.int64), kept, _around(words, kept), strict=True)])
            else:
                out.append([(int(gram_hashes(words, len(words)).view(np.int64)[0]), -len(words), b"")] if len(words) else [])
        yield pa.array([[{"gram": g, "pos": p, "around": a} for g, p, a in row] for row in out], _arrow_grams())


def _arrow_grams() -> pa.DataType:
    return pa.list_(pa.struct([("gram", pa.int64()), ("pos", pa.int32()), ("around", pa.binary())]))


def document_grams(seen: np.ndarray, short: list[int]):
    """Word counts and those fingerprints of documents that the filter of item grams lets through."""

    @tidy
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in texts:
            counts, found = [], []
            for text in batch:
                words = hashes.of(plain_words(text.as_py()))
                counts.append(len(words))
                row = []
                if len(words) >= WINDOW:
                    kept, grams = winnowed(words)
                    hit = seen[grams >> np.uint64(64 - FILTER_BITS)]
                    if hit.any():
                        around = _around(words, kept[hit])
                        row = [{"gram": int(g), "pos": int(p), "around": a.tobytes()} for g, p, a in zip(grams[hit].view(np.int64), kept[hit], around, strict=True)]
                for size in short:
                    grams = gram_hashes(words, size)
                    hit = np.flatnonzero(seen[grams >> np.uint64(64 - FILTER_BITS)])
                    row += [{"gram": int(g), "pos": int(p), "around": b""} for g, p in zip(grams[hit].view(np.int64), hit, strict=True)]
                found.append(row)
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, _arrow_grams())], ["n_words", "grams"])

    return F.arrow_udf(find, f"n_words long, grams {_GRAMS}")


def _covered(pairs: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """First word and length of the shared span around two equal grams; null if under ten words."""
    for pos, here, size, there in pairs:
        spans = []
        for p, a, n, b in zip(pos.to_pylist(), here.to_pylist(), size.to_pylist(), there.to_pylist(), strict=True):
            if n < 0:
                spans.append({"first": p, "size": -n})
                continue
            same = np.frombuffer(a, np.uint64) == np.frombuffer(b, np.uint64)
            same &= np.frombuffer(a, np.uint64) != 0
            left = int(np.append(~same[:SIDE][::-1], True).argmax())
            right = int(np.append(~same[SIDE + GRAM :], True).argmax())
            wide = left + GRAM + right >= WINDOW and same[SIDE : SIDE + GRAM].all()
            spans.append({"first": p - left, "size": left + GRAM + right} if wide else None)
        yield pa.array(spans, pa.struct([("first", pa.int32()), ("size", pa.int32())]))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in ten consecutive words of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored.  An item of fewer than ten words matches as a whole; null and empty texts
    match nothing.  Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_hit``, ``n_items``, ``items_sha256`` (of the sorted item ids) and ``contaminated``.  Rows that
    repeat both doc_id and text count as one document and give equal rows.
    """
    items = (
        benchmark.where("item_id is not null")
        .select("item_id", F.explode(F.arrow_udf(item_grams, _GRAMS)("text")).alias("g"))
        .groupBy("g")
        .agg(F.collect_set("item_id").alias("items"))
        .select(F.col("g.gram").alias("gram"), F.col("g.pos").alias("item_pos"), F.col("g.around").alias("item_around"), "items")
        .checkpoint()
    )
    # A bitmap of fixed size tells which grams can match at all.
    slots = items.select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).cast("int").alias("slot")).distinct().toPandas()["slot"]
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[slots.to_numpy(np.int64)] = True
    short = sorted(-r.item_pos for r in items.where("item_pos < 0").select("item_pos").distinct().collect())

    read = docs.select("doc_id", F.xxhash64("text").alias("text_key"), document_grams(seen, short)("text").alias("d")).checkpoint()
    salt = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(SALTS))
    grams = read.where(F.size("d.grams") > 0).select("doc_id", "text_key", salt.alias("salt"), F.explode("d.grams").alias("g"))
    spread = items.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    same_kind = (F.length("g.around") > 0) == (F.col("item_pos") >= 0)
    met = grams.withColumn("gram", F.col("g.gram")).join(spread, ["gram", "salt"]).where(same_kind)
    spans = (
        met.withColumn("span", F.arrow_udf(_covered, "first int, size int")("g.pos", "g.around", "item_pos", "item_around"))
        .where("span is not null")
        .select("doc_id", "text_key", "items", F.sequence(F.col("span.first"), F.col("span.first") + F.col("span.size") - 1).alias("words"))
    )
    hits = spans.groupBy("doc_id", "text_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("words")))).cast("long").alias("n_hit"),
        F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_set("items"))), lambda i: i.cast("string"))).alias("items"),
    )
    left, right = read.alias("r"), hits.alias("h")
    same = F.col("r.doc_id").eqNullSafe(F.col("h.doc_id")) & F.col("r.text_key").eqNullSafe(F.col("h.text_key"))
    n_hit = F.coalesce("h.n_hit", F.lit(0).cast("long"))
    return left.join(right, same, "left").select(
        "r.doc_id",
        "r.d.n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.size("h.items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("h.items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "r.text_key",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_hits(docs, benchmark).drop("text_key")
