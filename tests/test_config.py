"""Where jobs keep state when the session names no checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
from pyspark.sql import SparkSession
from boletim.config import run_folder, state_root
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
first = state_root(spark)
assert state_root(spark) == first
print(first)
print(run_folder(spark, "job"))
spark.stop()
"""


def test_local_session_without_checkpoint_dir_gets_one(tmp_path):
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir))
    root = Path(__file__).resolve().parent.parent
    env["PYTHONPATH"] = os.pathsep.join(filter(None, [str(root), env.get("PYTHONPATH")]))
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300
    )
    assert out.returncode == 0, out.stderr[-2000:]
    first, job = out.stdout.strip().splitlines()[-2:]
    assert "boletim-state-" in first and job.startswith(first + "/job-")
