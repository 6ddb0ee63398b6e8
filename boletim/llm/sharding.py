"""Documents dealt to training shards by a weighted hash tree, with DataFrame functions only.

The tree has three levels: regions hold racks, racks hold shards.  Every region draws a
number from a document's key; the least draw wins, and draws are the smaller the more
weight a region has.  A draw also descends into the region: it picks a rack, then a place
in the rack, and counts only if a shard stands there, or with the chance of the shard's
weight if that is below one.  Otherwise the region draws again, later in the race.

So a draw depends on nothing but the key and the region.  A shard that is added, or gains
weight, takes documents into itself and moves no other; one that loses weight only gives
some away.  A shard's part of the documents is its part of all weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.config import run_folder

SHARDS = 8
RACKS, PLACES = 2, 2
# A draw misses with a chance of 3/4 at most in a region of one shard, so a document runs out
# of draws once in 10^16; it then keeps to the first shard, which breaks none of the laws.
DRAWS = 128


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard of each key, given the shards' weights, above 0 and at most 1, in order of joining."""
    if not weights or not all(0 < w <= 1 for w in weights):
        raise ValueError("every shard needs a weight above 0 and at most 1")
    size = RACKS * PLACES
    regions = [_region_draw(key, first, weights[first : first + size]) for first in range(0, len(weights), size)]
    return F.array_min(F.array(*regions))["shard"]


def _chance(*parts: Column) -> Column:
    """A number above 0 and below 1 drawn from a hash of the parts."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + 0.5) / float(1 << 53)


def _region_draw(key: Column, first: int, weights: list[float]) -> Column:
    """When the region's first valid draw comes, and the shard that it descends to."""
    region = F.lit(first)
    places = F.array(*[F.lit(float(w)) for w in [*weights, *[0.0] * (RACKS * PLACES - len(weights))]])

    def place(draw: Column) -> Column:
        rack = F.pmod(F.xxhash64(key, region, draw, F.lit("rack")), F.lit(RACKS))
        return (rack * PLACES + F.pmod(F.xxhash64(key, region, draw, rack), F.lit(PLACES))).cast("int")

    def after(time: Column, draw: Column) -> Column:
        return time - F.log(_chance(key, region, draw))

    if weights == [1.0] * (RACKS * PLACES):
        return F.struct(after(F.lit(0.0), F.lit(0)).alias("time"), (region + place(F.lit(0))).alias("shard"))

    def again(found: Column, draw: Column) -> Column:
        stands = _chance(key, region, draw, F.lit("place")) < F.get(places, place(draw))
        shard = F.when(stands, region + place(draw))
        return F.when(found["shard"].isNotNull(), found).otherwise(
            F.struct(after(found["time"], draw).alias("time"), shard.alias("shard"))
        )

    nothing = F.struct(F.lit(0.0).alias("time"), F.lit(None).cast("int").alias("shard"))
    drawn = F.aggregate(F.sequence(F.lit(0), F.lit(DRAWS - 1)), nothing, again)
    time = F.when(drawn["shard"].isNull(), float("inf")).otherwise(drawn["time"])
    return F.struct(time.alias("time"), F.coalesce(drawn["shard"], region).alias("shard"))


def document_key() -> Column:
    """What decides a document's shard: its doc_id, or its text where it has no doc_id."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit("text"), "text")).otherwise(F.xxhash64("doc_id"))


def write_shards(
    docs: DataFrame, folder: str, weights: list[float] | None = None, columns: tuple = ("doc_id", "text")
) -> DataFrame:
    """Write documents to ``folder/shard=N`` as Parquet and return ``columns`` of the stored rows.

    ``docs`` needs ``doc_id`` and ``text``, which are stored as they are; other columns are
    left out.  Rows that repeat a doc_id share a shard; null and empty texts are stored like
    others.  ``weights`` has a weight for each shard, by default eight equal ones.  The result
    adds ``shard`` and ``slot``, a row's place among the rows of its shard, from 0 without
    gaps, in the order in which the files hold them.  A shard that holds much of the data is
    written by many tasks.
    """
    shard = shard_of(document_key(), weights or [1.0] * SHARDS)
    dealt = docs.select("doc_id", "text", shard.alias("shard"))
    dealt.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    stored = docs.sparkSession.read.schema(dealt.schema).parquet(folder)
    return _numbered(stored, columns)


def _numbered(stored: DataFrame, columns: tuple) -> DataFrame:
    """Add ``slot``: a row's place in its file after the rows of the shard's earlier files.

    The columns are computed before the join, so texts don't move for those that only measure them.
    """
    place = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    rows = stored.select(*columns, "shard", *[c.alias(name) for name, c in place.items()])
    files = rows.groupBy("shard", "_file").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    return rows.join(starts, "_file").withColumn("slot", F.col("_start") + F.col("_row")).drop("_file", "_start", "_row")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``documents`` table to eight shards; return where each document went.

    ``grown_shard`` is the shard it would have among nine.
    """
    text = F.coalesce("text", F.lit(""))
    columns = (
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(document_key(), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return write_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), run_folder(spark, "shards"), columns=columns)
