"""A panel where one place, and copies of one row, make up a third of all
rows: results stay exact, and copies collapse before any shuffle."""

from __future__ import annotations

import datetime as dt

import pytest
from boletim.operators.quality import dedupe_panel, duplicate_key_report
from boletim.schema import PANEL_SCHEMA


@pytest.fixture(scope="module")
def hot_panel(spark):
    # Made-up rows: 60 municipalities over 30 days, then one row repeated
    # until its copies are a third of the panel.
    day0 = dt.date(2020, 6, 1)
    rows = []
    for m in range(60):
        total = 0
        for i in range(30):
            total += m + i
            d = (day0 + dt.timedelta(days=i)).isoformat()
            rows.append(
                ("Sul", "XX", f"M{m}", 35, 3500000 + m, 35001, "D", d, 23, 1000, total, m + i, 0, 0, None, None, 0)
            )
    hot = rows[0]
    rows.extend([hot] * (len(rows) // 2))
    return spark.createDataFrame(rows, PANEL_SCHEMA).repartition(8)


def partial_before_exchange(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    # Child operators print below their parent: a partial aggregate feeds the exchange.
    return any("partial_" in line or "HashAggregate" in line for line in lines[exchange + 1 :])


def test_copies_collapse_map_side_and_results_stay_exact(spark, hot_panel):
    assert dedupe_panel(hot_panel).count() == 60 * 30
    report = duplicate_key_report(hot_panel).collect()
    assert len(report) == 1
    assert report[0].linhas == 1 + 60 * 30 // 2 and report[0].versoes == 1
    assert partial_before_exchange(dedupe_panel(hot_panel))
    assert partial_before_exchange(duplicate_key_report(hot_panel))
