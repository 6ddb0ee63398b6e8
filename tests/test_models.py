"""Forecast, anomaly flags, reproduction number, curve groups and nowcast:
checked by held-out accuracy, constructed series and laws."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from boletim import jobs
from boletim.config import PANEL_TOPIC
from boletim.operators.anomalies import reporting_anomaly_flags
from boletim.operators.clustering import curve_clustering_states
from boletim.operators.forecast import baseline_forecast, new_case_forecast
from boletim.operators.nowcast import nowcast_late_reports
from boletim.operators.transmission import reproduction_number_estimate, serial_interval_weight
from boletim.schema import PANEL_SCHEMA


def state_rows(series: dict[int, list[int]], start="2020-03-01"):
    """Made-up state rows: one row per day of each series of daily new cases."""
    day0 = dt.date.fromisoformat(start)
    rows = []
    for coduf, values in series.items():
        total = 0
        for i, v in enumerate(values):
            total += v
            d = (day0 + dt.timedelta(days=i)).isoformat()
            rows.append(("Norte", f"S{coduf}", "", coduf, None, None, "", d, 10, 100000, total, v, 0, 0, None, None, None))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecast_beats_seven_day_mean_on_held_out_days(spark, data_root, folder):
    panel = jobs.panel(spark, f"{data_root}/{folder}")
    forecast = new_case_forecast(panel)
    base = baseline_forecast(panel)
    joined = forecast.join(
        base.select("coduf", "data", "casos_novos", F.col("previsao").alias("base")), ["coduf", "data"]
    )
    assert joined.count() == forecast.count() == base.count() > 0
    errors = joined.agg(
        F.avg(F.abs(F.col("previsao") - F.col("casos_novos"))).alias("model"),
        F.avg(F.abs(F.col("base") - F.col("casos_novos"))).alias("base"),
        F.min("previsao").alias("lowest"),
    ).first()
    assert errors.model <= errors.base
    assert errors.lowest >= 0


def test_anomaly_flags_catch_a_spike_and_a_correction(spark):
    values = [100 + (i % 3) for i in range(30)]
    values[20] = 900
    values[25] = -40
    panel = spark.createDataFrame(state_rows({11: values}), PANEL_SCHEMA)
    flags = {r.data: r.motivos for r in reporting_anomaly_flags(panel).collect()}
    # The spike is still inside the trailing window on the 26th, widening its spread.
    assert flags == {"2020-03-21": "casos_atipicos", "2020-03-26": "casos_negativos"}


def test_reproduction_number_is_one_for_flat_incidence(spark):
    panel = spark.createDataFrame(state_rows({11: [200] * 40}), PANEL_SCHEMA)
    late = reproduction_number_estimate(panel).where(F.col("data") >= "2020-03-25").collect()
    assert late and all(abs(r.rt - 1.0) < 0.02 for r in late)
    assert all(r.rt_inferior < r.rt < r.rt_superior for r in late)


def test_reproduction_number_above_one_when_growing(spark):
    values = [int(10 * 1.08**i) for i in range(40)]
    panel = spark.createDataFrame(state_rows({11: values}), PANEL_SCHEMA)
    last = reproduction_number_estimate(panel).where(F.col("data") == "2020-04-09").first()
    assert last.rt > 1.2


def test_serial_interval_weights_sum_to_one(spark):
    days = spark.range(1, 400).select(serial_interval_weight(F.col("id")).alias("w"))
    w = [r.w for r in days.collect()]
    assert abs(sum(w) - 1.0) < 1e-9 and w.index(max(w)) in (2, 3) and min(w[:60]) > 0


def test_states_with_the_same_shape_share_a_group(spark):
    wave = [0] * 10 + [5 * i for i in range(20)] + [100 - 5 * i for i in range(20)]
    late = [0] * 40 + [10 * i for i in range(10)]
    series = {11: wave, 12: [3 * v for v in wave], 13: late, 14: [7 * v for v in late]}
    panel = spark.createDataFrame(state_rows(series), PANEL_SCHEMA)
    groups = {r.coduf: r.grupo for r in curve_clustering_states(panel, k=2).collect()}
    assert groups[11] == groups[12] and groups[13] == groups[14] and groups[11] != groups[13]


def test_nowcast_scales_recent_dates_up(spark, small_dir):
    nowcast = jobs.nowcast_late_reports(spark, small_dir).collect()
    assert nowcast
    for r in nowcast:
        assert 0 < r.completude <= 1
        assert r.relatos_previstos >= r.relatos


def report_message(place: int, day: str, days_late: int, offset: int):
    """A municipal report made up for the test, published some days after its date."""
    sent = dt.datetime.fromisoformat(day) + dt.timedelta(days=1 + days_late, hours=1)
    body = {"coduf": 11, "codmun": place, "data": day, "casosNovos": 10, "obitosNovos": 1}
    return (None, json.dumps(body).encode(), PANEL_TOPIC, 0, offset, sent.replace(tzinfo=dt.UTC), 0)


def test_nowcast_learns_delays_of_any_length(spark, small_dir):
    schema = spark.read.parquet(f"{small_dir}/topic_messages.parquet").schema
    rows = [report_message(k, "2020-03-01", 0 if k < 5 else 30, k) for k in range(10)]
    rows += [report_message(k, "2020-03-21", 0, 20 + k) for k in range(5)]
    found = nowcast_late_reports(spark.createDataFrame(rows, schema)).collect()
    assert [(r.data, r.completude, r.relatos_previstos) for r in found] == [("2020-03-21", 0.5, 10.0)]


def test_conflicting_versions_and_short_histories_raise_no_flag(spark):
    rows = state_rows({11: [100] * 12, 12: [1, 90]})
    again = [r for r in state_rows({11: [101] * 12})]
    panel = spark.createDataFrame(rows + again, PANEL_SCHEMA)
    assert reporting_anomaly_flags(panel).count() == 0
