"""Queries without a SQL statement of their result, checked against brute
force, exact counts, round trips or laws."""

from __future__ import annotations

import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boletim import jobs
from boletim.operators.approx import approx_distinct_municipalities, approx_incidence_quantiles
from boletim.operators.levels import is_municipal
from boletim.operators.quality import conform_schema, municipality_name_lookup, SchemaMismatch
from boletim.schema import PANEL_COLUMNS


def brute_isotonic(y):
    """min over later ends of max over earlier starts of block means."""
    n = len(y)
    out = []
    for i in range(n):
        best = min(
            max(np.mean(y[j : k + 1]) for j in range(0, i + 1)) for k in range(i, n)
        )
        out.append(best)
    return np.array(out)


def test_monotone_repair_laws(spark, odd_dir):
    repaired = jobs.monotone_cumulative_repair(spark, odd_dir).toPandas()
    for _, group in repaired.sort_values(["codmun", "data"]).groupby("codmun"):
        fitted = group["casos_ajustado"].to_numpy()
        raw = group["casosAcumulado"].to_numpy()
        assert np.all(np.diff(fitted) >= -1e-9)
        assert abs(fitted.mean() - raw.mean()) < 1e-6
        if np.all(np.diff(raw) >= 0):
            assert np.allclose(fitted, raw)


def test_approx_distinct_within_bound(spark, odd_dir):
    panel = jobs.panel(spark, odd_dir)
    rows = panel.where(is_municipal() & F.col("coduf").isNotNull())
    exact = dict(rows.groupBy("coduf").agg(F.count_distinct("codmun")).collect())
    approx = dict(approx_distinct_municipalities(panel).collect())
    assert set(approx) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_bound(spark, odd_dir):
    panel = jobs.panel(spark, odd_dir)
    got = {r.coduf: r for r in approx_incidence_quantiles(panel, "2020-09-20").collect()}
    rows = (
        panel.where(is_municipal() & F.col("coduf").isNotNull() & (F.col("data") == "2020-09-20"))
        .distinct()
        .withColumn("inc", F.try_divide("casosAcumulado", "populacaoTCU2019") * 100000.0)
        .where(F.col("inc").isNotNull())
        .toPandas()
    )
    for coduf, g in rows.groupby("coduf"):
        values = np.sort(g["inc"].to_numpy())
        n = len(values)
        r = got[coduf]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = int(np.ceil(q * n))
            ranks = np.nonzero(np.isclose(values, v))[0] + 1
            slack = max(1, int(0.01 * n))
            assert any(abs(rank - target) <= slack for rank in ranks)


def strip_accents(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))


def test_name_lookup_ignores_case_accents_form_and_spaces(spark, small_dir):
    panel = jobs.panel(spark, small_dir)
    name = (
        panel.where(is_municipal() & F.col("municipio").rlike("[^\\x00-\\x7F]"))
        .agg(F.min("municipio"))
        .first()[0]
    )
    variants = [
        name,
        name.upper(),
        strip_accents(name),
        unicodedata.normalize("NFD", name),
        "  " + "   ".join(name.lower().split()) + "\t",
    ]
    results = [sorted(map(tuple, municipality_name_lookup(panel, v).collect())) for v in variants]
    assert results[0]
    assert all(r == results[0] for r in results)


def test_name_lookup_picks_most_frequent_spelling(spark):
    # Made-up rows: one code spelled two ways, the second spelling more often.
    rows = [
        ("Norte", "AA", "São João", 11, 1100015, None, "", "2020-01-01", 1, 10, 1, 1, 0, 0, None, None, 0),
        ("Norte", "AA", "SAO JOAO", 11, 1100015, None, "", "2020-01-02", 1, 10, 1, 1, 0, 0, None, None, 0),
        ("Norte", "AA", "SAO JOAO", 11, 1100015, None, "", "2020-01-03", 1, 10, 1, 1, 0, 0, None, None, 0),
    ]
    from boletim.schema import PANEL_SCHEMA

    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    got = municipality_name_lookup(panel, "sao joao").collect()
    assert [tuple(r) for r in got] == [(1100015, 11, "AA", "SAO JOAO")]


def test_schema_validation_statuses(spark, small_dir):
    panel = jobs.panel(spark, small_dir)
    report = {r.expected_column: r for r in jobs.validate_panel_schema(spark, small_dir).collect()}
    assert all(r.status == "ok" for r in report.values())
    assert report["Interior_metropolitana"].found_column == "interior_metropolitana"
    broken = panel.drop("estado").withColumn("semanaEpi", F.col("semanaEpi").cast("bigint"))
    from boletim.operators.quality import validate_panel_schema

    status = {r.expected_column: r.status for r in validate_panel_schema(spark, broken).collect()}
    assert status["estado"] == "missing" and status["semanaEpi"] == "type_mismatch"
    with pytest.raises(SchemaMismatch):
        conform_schema(spark, broken)
    assert "coduf" in conform_schema(spark, panel).columns


LINE = st.lists(
    st.sampled_from(["Norte", "AA", "", "11", "12.0", "x", "\\N", "2020-09-01", "-3"]),
    min_size=0,
    max_size=20,
).map(";".join)


def test_quality_profile_matches_pandas(spark, odd_dir):
    from boletim.schema import STRING_COLUMNS

    panel = jobs.panel(spark, odd_dir)
    got = {r.coluna: tuple(r)[1:] for r in jobs.panel_quality_profile(spark, odd_dir).collect()}
    pdf = panel.toPandas()
    assert set(got) == set(PANEL_COLUMNS)
    for c in PANEL_COLUMNS:
        s = pdf[c]
        present = s.dropna()
        if c in STRING_COLUMNS:
            empty, negative, zero = int((present == "").sum()), 0, 0
        else:
            empty, negative, zero = 0, int((present < 0).sum()), int((present == 0).sum())
        expected = (len(pdf), int(s.isna().sum()), empty, negative, zero, int(present.nunique()))
        assert got[c] == expected, c


def cost_of(y, a, b):
    x = np.arange(a, b)
    line = np.polyval(np.polyfit(x, y[a:b], 1), x)
    return 1 + ((y[a:b] - line) ** 2).sum()


def least_cost(y, a=0):
    if a == len(y):
        return 0
    return min((cost_of(y, a, b) + least_cost(y, b) for b in range(a + 3, len(y) + 1)), default=np.inf)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 500), min_size=0, max_size=12))
def test_phases_have_the_least_cost(values):
    from boletim.operators.phases import best_phases

    phases = best_phases(np.array(values, float))
    if len(values) < 3:
        assert phases == []
        return
    assert [p[0] for p in phases] == [0, *np.cumsum([p[1] for p in phases])[:-1]]
    assert sum(p[1] for p in phases) == len(values) and min(p[1] for p in phases) >= 3
    y = np.log1p(np.array(values, float))
    assert sum(cost_of(y, a, a + n) for a, n, _ in phases) == pytest.approx(least_cost(y), abs=1e-6)
    a, n, growth = phases[0]
    assert growth == pytest.approx(np.exp(np.polyfit(np.arange(n), y[:n], 1)[0]))


def test_phases_cover_the_whole_weeks_of_each_municipality(spark):
    from boletim.operators.phases import epidemic_phases

    # Reports from Wednesday 2020-03-04 to Thursday 2020-04-30, doubling every week, made up for the test.
    import datetime as dt

    days = [dt.date(2020, 3, 4) + dt.timedelta(k) for k in range(58)]
    rows = [(5, "X", d.isoformat(), 2 ** (k // 7) * 10) for k, d in enumerate(days) if k != 20] * 2
    rows += [(6, "Y", "2020-03-04", 1), (7, "", "2020-03-04", 1), (5, "X", "no date", 9), (5, "X", "2020-03-12", None)]
    found = epidemic_phases(spark.createDataFrame(rows, "codmun int, municipio string, data string, casosNovos int")).collect()
    assert {r.codmun for r in found} == {5}
    assert found[0].inicio == dt.date(2020, 3, 8) and max(r.fim for r in found) == dt.date(2020, 4, 19)
    assert sum(r.semanas for r in found) == 7 and found[0].crescimento == pytest.approx(2, rel=0.15)
