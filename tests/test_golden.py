"""End to end over two small extract files with known reports."""

from __future__ import annotations
from boletim.plans import reports
from boletim.plans.ingest import state_report_partitions
from tests.fixtures import lines_frame

AS_OF = "2022-08-07"


def test_state_code_partitions(spark):
    parts = state_report_partitions(lines_frame(spark)).collect()
    assert sorted(r.partition_name for r in parts) == [
        "coduf=11",
        "coduf=41",
        "coduf=42",
        "coduf=76",
        "coduf=__HIVE_DEFAULT_PARTITION__",
    ]
