"""Short-term forecast of each state's daily new cases.

Each state's daily series (one value per report date, so bounded by the
calendar) is handed to pandas once.  Every forecaster reads the whole
history, with weights that halve at its own pace.  Each is backtested from
every second week of the history, using only data up to that day, and the one
with the lowest mean absolute error forecasts the two weeks after the cutoff.
The seven-day mean is among them and wins ties.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.operators.series import state_daily_new_cases
from boletim.operators.snapshots import latest_report_date_value

# Ship this module's functions to executors by value, so Python workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HORIZON_DAYS = 14
# Days in which a value's weight halves.
HALF_LIVES = (3, 7, 14)
FORECAST_SCHEMA = "coduf int, data string, previsao double"


def _forecasts(days: np.ndarray, y: np.ndarray, horizon: np.ndarray) -> dict[str, np.ndarray]:
    """Forecasts for the ``horizon`` days from the values ``y`` on earlier ``days``."""
    out = {"mean7": np.full(len(horizon), y[-7:].mean() if len(y) else 0.0)}
    for half_life in HALF_LIVES:
        weights = 0.5 ** ((days.max(initial=0) - days) / half_life)
        level = (weights * y).sum() / max(weights.sum(), 1e-9)
        out[f"level{half_life}"] = np.full(len(horizon), level)
        # Each weekday's part of the level, drawn to an even week by one week's weight.
        long = 0.5 ** ((days.max(initial=0) - days) / (4 * half_life))
        mean = (long * y).sum() / max(long.sum(), 1e-9)
        sums = np.bincount(days % 7, long * y, 7) + mean
        parts = sums / (np.bincount(days % 7, long, 7) + 1)
        out[f"weekday{half_life}"] = level * parts[horizon % 7] / max(parts.mean(), 1e-9)
    return out


def _forecast_state(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.assign(day=pd.to_datetime(pdf["data"]).to_numpy().astype("datetime64[D]").astype(np.int64))
    pdf = pdf.sort_values("day")
    train = pdf[pdf["is_train"]].dropna(subset=["casos_novos"])
    target = pdf[~pdf["is_train"]]
    days, y = train["day"].to_numpy(), train["casos_novos"].to_numpy(dtype=float)
    errors: dict[str, float] = {"mean7": 0.0}
    for end in range(days.max(initial=0) - HORIZON_DAYS, days.min(initial=0), -HORIZON_DAYS):
        known, ahead = days <= end, (days > end) & (days <= end + HORIZON_DAYS)
        for name, values in _forecasts(days[known], y[known], days[ahead]).items():
            errors[name] = errors.get(name, 0.0) + float(np.abs(values - y[ahead]).sum())
    choice = min(errors, key=lambda name: (errors[name], name != "mean7"))
    prediction = _forecasts(days, y, target["day"].to_numpy())[choice]
    return pd.DataFrame(
        {
            "coduf": target["coduf"].to_numpy(),
            "data": target["data"].to_numpy(),
            "previsao": np.maximum(prediction, 0.0),
        }
    )


def new_case_forecast(panel: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast each state's daily new cases for the ``horizon_days`` after the
    cutoff, ``horizon_days`` before the panel's latest valid date; training
    uses only values dated on or before the cutoff."""
    latest = latest_report_date_value(panel)
    cutoff = F.date_sub(F.lit(latest).cast("date"), horizon_days)
    daily = state_daily_new_cases(panel)
    rows = daily.where(F.col("d") <= F.date_add(cutoff, horizon_days)).select(
        "coduf",
        "data",
        F.col("casos_novos").cast("double").alias("casos_novos"),
        (F.col("d") <= cutoff).alias("is_train"),
    )
    # Target rows carry no value into the model.
    rows = rows.withColumn(
        "casos_novos", F.when(F.col("is_train"), F.col("casos_novos"))
    )
    return rows.groupBy("coduf").applyInPandas(_forecast_state, FORECAST_SCHEMA)


def baseline_forecast(panel: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Each state's mean over its last 7 days to the cutoff, for every target date."""
    latest = latest_report_date_value(panel)
    cutoff = F.date_sub(F.lit(latest).cast("date"), horizon_days)
    daily = state_daily_new_cases(panel)
    window = daily.where((F.col("d") <= cutoff) & (F.col("d") > F.date_sub(cutoff, 7)))
    means = window.groupBy("coduf").agg(F.avg("casos_novos").alias("previsao"))
    targets = daily.where((F.col("d") > cutoff) & (F.col("d") <= F.date_add(cutoff, horizon_days)))
    return targets.join(means, "coduf", "left").select(
        "coduf", "data", F.coalesce("previsao", F.lit(0.0)).alias("previsao"), "casos_novos"
    )
