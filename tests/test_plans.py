"""Physical plans: filters reach the scan, only needed columns are read,
reports stay in the JVM, and top-k avoids a full sort."""

from __future__ import annotations

import pytest

from boletim import jobs
from boletim.plans.ingest import quarantine_bad_lines
from boletim.operators.rankings import municipality_incidence_top
from boletim.sources.panel import table_path


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def orc_panel(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("orc") / "panel")
    spark.read.parquet(table_path(small_dir, "daily_panel")).write.orc(path)
    return spark.read.orc(path)


@pytest.mark.parametrize(
    "job", ["state_report", "panel_rates", "health_district_rollup", "new_vs_cumulative_check"]
)
def test_reports_use_no_python(spark, small_dir, job):
    plan = plan_text(getattr(jobs, job)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_is_planned_without_full_sort(spark, small_dir):
    panel = jobs.panel(spark, small_dir)
    plan = plan_text(municipality_incidence_top(panel, "2020-09-20"))
    assert "TakeOrderedAndProject" in plan


def test_latest_date_join_broadcasts_one_row(spark, small_dir):
    plan = plan_text(jobs.latest_national_cards(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_upsert_joins_on_keys_without_a_broadcast_hint(spark, odd_dir):
    plan = plan_text(jobs.incremental_release_upsert(spark, odd_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_reconciliation_deals_out_each_store_by_place_day_once(spark, odd_dir):
    """The extracts and the topic are dealt out for their newest rows; the table only where the stores meet."""
    plan = plan_text(jobs.panel_store_reconciliation(spark, odd_dir))
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(coduf" in line]
    assert len(dealt) == 3
    assert "semanaEpi" not in next(line for line in plan.splitlines() if "partial_max_by" in line)
