"""Periodic runs: stretches of a text in which the same words return at a fixed distance.

Periods are searched band by band; every band is an octave, but for the first.  For each
band a text is cut into overlapping tiles, longer for longer periods, and every tile is
solved alone: at boundaries a few words apart, a Z-function tells for every period of the
band how far the words after the boundary repeat the ones a period earlier, and another
one how far those before it do.  Fragments from all tiles of a text and period are then
stitched into whole runs.

A run of period ``p`` repeats at least ``max(p, 12 - p)`` words, so one of the boundaries is
followed by a few of them.  Tiles without such a boundary cannot hold a run and are not dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.llm.words import mix

SHORTEST = 12
TILE_PERIODS = 16

_TILE = "band int, start int, at binary, words binary"
_FRAGMENT = "text_key string, period int, start int, end int"
_RUNS = "array<struct<start:long,length:long,period:long>>"


class Band(NamedTuple):
    """Periods ``low`` to ``high``, boundaries ``step`` words apart, ``gram`` words to repeat at one."""

    low: int
    high: int
    step: int
    gram: int


@lru_cache
def band(number: int) -> Band:
    if number == 0:
        return Band(1, 7, 3, 4)
    low = 4 << number
    return Band(low, 2 * low - 1, low // 2, low // 2)


def word_numbers(text: str | None) -> np.ndarray:
    """The text's words between ASCII white space, numbered by first appearance."""
    numbers: dict[bytes, int] = {}
    words = text.encode().split() if text else []
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))


def repeating_boundaries(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each band, the boundaries whose next words return a period of the band later."""
    grams, size, number = mix(words.astype(np.uint64) + np.uint64(1)), 1, 0
    while 2 * band(number).low <= len(words) >= SHORTEST:
        low, high, step, gram = band(number)
        while size < gram:
            grams = mix(grams[:-size] * np.uint64(3) + grams[size:])
            size *= 2
            if size == 4 and len(np.unique(grams)) == len(grams):
                return
        at = np.arange(0, len(grams) - low, step)
        if len(at):
            # Past the end there is nothing to repeat: a value of its own for each place.
            later = np.concatenate([grams[low:], np.arange(high - low, dtype=np.uint64)])
            hits = (sliding_window_view(later, high - low + 1)[at] == grams[at, None]).any(axis=1)
            if hits.any():
                yield number, at[hits]
        number += 1


def tiles_of(words: np.ndarray) -> list[tuple[int, int, bytes, bytes]]:
    """The tiles that may hold part of a run: band, first word, boundaries and words."""
    tiles = []
    for number, at in repeating_boundaries(words):
        _, high, step, gram = band(number)
        core = TILE_PERIODS * (high + 1)
        for own in np.split(at, np.flatnonzero(np.diff(at // core)) + 1):
            start = max(0, int(own[0]) - step)
            part = words[start : int(own[-1]) + step + gram + high]
            tiles.append((number, start, (own - start).astype("<i4").tobytes(), part.astype("<i4").tobytes()))
    return tiles


def has_tiles(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Whether a text has any tile that may hold part of a run."""
    for batch in texts:
        yield pa.array([next(repeating_boundaries(word_numbers(t.as_py())), None) is not None for t in batch], pa.bool_())


def cut_into_tiles(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    fields = [("band", pa.int32()), ("start", pa.int32()), ("at", pa.binary()), ("words", pa.binary())]
    names = [name for name, _ in fields]
    for batch in texts:
        tiles = [[dict(zip(names, t, strict=True)) for t in tiles_of(word_numbers(text.as_py()))] for text in batch]
        yield pa.array(tiles, pa.list_(pa.struct(fields)))


def z_function(s: list[int]) -> list[int]:
    """For each place, how many items from there on equal the list's first ones."""
    n = len(s)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


@lru_cache(maxsize=100_000)
def largest_divisors(period: int) -> tuple[int, ...]:
    """The period divided by each of its prime factors."""
    rest, factor, found = period, 2, []
    while factor * factor <= rest:
        if rest % factor == 0:
            found.append(period // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return (*found, period // rest) if rest > 1 else tuple(found)


def solve_tile(number: int, at: list[int], words: list[int]) -> Iterator[tuple[int, int, int]]:
    """Stretches of the tile in which every word returns a period later: period, start and end.

    Periods that are multiples of a shorter one are left to that one.
    """
    low, high, step, gram = band(number)
    open_stretches: dict[int, list[int]] = {}
    for b in at:
        after = z_function(words[b : b + step + gram + high])
        periods = [
            p
            for p in range(low, min(high + 1, len(after)))
            if after[p] >= gram and not any(after[q] >= p - q for q in largest_divisors(p))
        ]
        if not periods:
            continue
        first, last = max(0, b - step), min(b + high, len(words))
        before = z_function([*words[first:b][::-1], -1, *words[first:last][::-1]])
        for p in periods:
            start = b - before[b - first + 1 + last - b - p]
            end = b + min(after[p], step + gram)
            stretch = open_stretches.get(p)
            if stretch and start <= stretch[1]:
                stretch[1] = max(end, stretch[1])
                continue
            if stretch:
                yield (p, *stretch)
            open_stretches[p] = [start, end]
    for p, stretch in open_stretches.items():
        yield (p, *stretch)


def solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for tile in batch.to_pylist():
            at, words = (np.frombuffer(tile[k], "<i4").tolist() for k in ("at", "words"))
            for period, start, end in solve_tile(tile["band"], at, words):
                out.append((tile["text_key"], period, tile["start"] + start, tile["start"] + end))
        columns = list(zip(*out, strict=True)) or [[]] * 4
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["text_key", "period", "start", "end"]
        )


def without_repeats(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The text's words, one space between them, without those that a run repeats."""
    for texts, runs in pairs:
        out = []
        for text, found in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
            words = (text or "").encode().split()
            edges = np.zeros(len(words) + 1, np.int64)
            for run in found or ():
                edges[run["start"] + run["period"]] += 1
                edges[run["start"] + run["length"]] -= 1
            kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
            out.append(b" ".join([words[k] for k in kept]).decode())
        yield pa.array(out, pa.string())


def stitched(fragments: DataFrame) -> DataFrame:
    """Whole runs of each text, from fragments that overlap or touch."""
    earlier = Window.partitionBy("text_key", "period").orderBy("start", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    islands = fragments.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    islands = islands.withColumn("island", F.sum("opens").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    stretches = islands.groupBy("text_key", "period", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")
    run = F.struct(*[c.cast("long").alias(n) for c, n in ((F.col("start"), "start"), (length, "length"), (F.col("period"), "period"))])
    runs = stretches.where((length >= SHORTEST) & (length >= 2 * F.col("period")))
    return runs.groupBy("text_key").agg(F.array_sort(F.collect_list(run)).alias("runs"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and collapse each to its first period.

    A run is a stretch of words that repeats with a smallest period ``q``, has at least twelve words
    and two periods, and cannot be extended.  ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored, and a row stands for itself however often its doc_id or text repeats.  Returns for
    each row ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words, by start, then
    length) and ``text``, the words that no run repeats with one space between them.  A text that
    is null or has no words gives no runs and an empty text.
    """
    docs = docs.select("doc_id", "text")
    repeating = docs.where(F.arrow_udf(has_tiles, "boolean")("text")).withColumn("text_key", F.md5("text")).checkpoint()
    tiles = (
        repeating.select("text_key", F.explode(F.arrow_udf(cut_into_tiles, f"array<struct<{_fields(_TILE)}>>")("text")).alias("t"))
        .select("text_key", "t.*")
        .dropDuplicates(["text_key", "band", "start"])
    )
    runs = stitched(tiles.mapInArrow(solve_tiles, _FRAGMENT))
    found = repeating.join(runs, "text_key", "left").select(
        "doc_id",
        F.coalesce("runs", F.array().cast(_RUNS)).alias("runs"),
        F.arrow_udf(without_repeats, "string")("text", "runs").alias("text"),
    )
    plain = docs.where(~F.arrow_udf(has_tiles, "boolean")("text"))
    return found.unionByName(plain.select("doc_id", F.array().cast(_RUNS).alias("runs"), _single_spaced("text").alias("text")))


def _fields(schema: str) -> str:
    return schema.replace(" ", ":").replace(",:", ",")


def _single_spaced(text: str) -> Column:
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = longest["length"], -longest["p"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest["s"]).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
