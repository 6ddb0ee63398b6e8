"""The period in which each health district's cases most exceeded the national curve.

Every run of calendar days is scored by the likelihood ratio of a Poisson scan: how much
likelier the district's cases are with a raised rate inside the run than with the nation's
curve throughout.  A district is one short series; a task scans many of them at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.operators.levels import with_report_date

# Ship this module's functions to executors by value, so Python workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "codRegiaoSaude int, inicio date, fim date, casos bigint, esperado double, llr double"
# Districts scanned at once, few enough for their windows to stay in the processor's cache.
BLOCK = 128


def strongest_windows(cases: np.ndarray, nation: np.ndarray) -> tuple[np.ndarray, ...]:
    """The best window of every district, of those that have a raised one.

    ``cases`` has a row for each district and a column for each day.  Returns the districts' rows, the
    first and last days, cases, expected cases and scores.  Of equal scores the earliest first day
    wins, then the earliest last day.
    """
    rows = np.arange(len(cases))
    own = np.pad(np.cumsum(cases, axis=1), ((0, 0), (1, 0)))
    all_ = np.append(0, np.cumsum(nation))
    total, total_all = own[:, -1:], all_[-1]
    best, expected_best = np.full(len(cases), -np.inf), np.zeros(len(cases))
    begin, end = np.zeros((2, len(cases)), np.int64)
    for first in range(len(nation)):
        c, s = own[:, first + 1 :] - own[:, first : first + 1], all_[first + 1 :] - all_[first]
        raised = c * total_all > total * s
        expected = total * s / total_all
        inside, mean = c[raised], expected[raised]
        whole = np.repeat(total[:, 0], raised.sum(axis=1))
        rest = whole - inside
        outside = np.where(rest > 0, rest * np.log(np.maximum(rest, 1) / np.where(rest > 0, whole - mean, 1)), 0.0)
        score = np.full(c.shape, -np.inf)
        score[raised] = inside * np.log(inside / mean) + outside
        top = score.argmax(axis=1)
        better = np.flatnonzero(score[rows, top] > best)
        top = top[better]
        best[better], expected_best[better] = score[better, top], expected[better, top]
        begin[better], end[better] = first, first + top
    found = np.flatnonzero(best > -np.inf)
    begin, end = begin[found], end[found]
    return found, begin, end, own[found, end + 1] - own[found, begin], expected_best[found], best[found]


def district_outbreak_scan(panel: DataFrame) -> DataFrame:
    """One row per health district that ever ran above the nation's curve.

    Conflicting rows of a municipality's day count once, with their greatest new cases;
    missing and negative counts are 0.  The nation's curve, one number per calendar day, goes to
    every task.
    """
    rows = with_report_date(panel.where("codmun is not null and codRegiaoSaude is not null"))
    places = rows.groupBy("codRegiaoSaude", "codmun", "d").agg(F.max("casosNovos").alias("n"))
    daily = places.groupBy("codRegiaoSaude", "d").agg(F.sum(F.when(F.col("n") > 0, F.col("n")).otherwise(0)).alias("n"))
    curve = {r.d: r.n for r in daily.groupBy(F.unix_date("d").alias("d")).agg(F.sum("n").alias("n")).collect()}
    start = min(curve, default=0)
    nation = np.array([curve.get(d, 0) for d in range(start, max(curve, default=-1) + 1)], np.int64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = batch.slice(at, BLOCK)
                days = block["days"].flatten()
                cases = np.zeros((len(block), len(nation)), np.int64)
                district = np.repeat(np.arange(len(block)), block["days"].value_lengths().to_numpy())
                cases[district, days.field("d").to_numpy() - start] = days.field("n").to_numpy()
                found, begin, end, *counts = strongest_windows(cases, nation)
                dates = [pa.array((start + day).astype(np.int32)).cast(pa.date32()) for day in (begin, end)]
                columns = [block["codRegiaoSaude"].take(pa.array(found)), *dates, *map(pa.array, counts)]
                yield pa.RecordBatch.from_arrays(columns, ["codRegiaoSaude", "inicio", "fim", "casos", "esperado", "llr"])

    series = daily.groupBy("codRegiaoSaude").agg(F.collect_list(F.struct(F.unix_date("d").alias("d"), "n")).alias("days"))
    return series.mapInArrow(scan, SCHEMA)
