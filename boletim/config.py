"""Defaults shared by the jobs, and where jobs keep durable state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Label of the national rows in the region column.
NATIONAL_LABEL = "Brasil"
# State code the publisher gives the national rows.
NATIONAL_CODE = 76
# Text of the first field on a header line.
HEADER_MARK = "regiao"

# Report date used when a job is not given one: a date inside the panel's
# published range (2020-03-01 to 2020-09-26).
DEFAULT_REPORT_DATE = "2020-09-20"
# Day whose rows a partition replacement refreshes by default.
DEFAULT_REPLACE_DATE = "2020-09-01"
# Rows the console shows of the state report.
STATE_REPORT_CONSOLE_ROWS = 28

# Topic names.
PANEL_TOPIC = "PanelDaily"
DEATHS_TOPIC = "Deaths_Total"
STATES_TOPIC = "State_Reports"


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, commit logs and job output.

    Uses the cluster's ``spark.checkpoint.dir`` (or a checkpoint directory
    already set on the context).  Only a local session without one gets a
    fresh temporary folder, which then becomes the context's checkpoint
    directory so that later jobs reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="boletim-state-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the state root for one run of a job."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
