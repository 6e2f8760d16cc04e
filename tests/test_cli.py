"""The command line lists every job and runs one."""

from __future__ import annotations

import os
import subprocess
import sys

from encore.__main__ import main
from encore.config import application_address


def test_a_job_runs_from_the_command_line(spark, small_dir, capsys, tmp_path):
    out = str(tmp_path / "levels")
    assert main(["plays_by_level", "--data-dir", small_dir, "--output", out]) == 0
    assert {r.level for r in spark.read.parquet(out).collect()} == {"free", "paid"}


def test_another_process_joins_the_running_application(spark):
    script = "from encore.config import join_application; s = join_application({'encore.database': 'other'}); " \
             "print(s.sparkContext.applicationId, s.range(3).count(), s.conf.get('encore.database'))"
    environment = {**os.environ, **application_address(spark)}
    said = subprocess.run([sys.executable, "-c", script], env=environment, check=True, capture_output=True, text=True).stdout
    assert said.split() == [spark.sparkContext.applicationId, "3", "other"]
    assert spark.conf.get("encore.database") == "test_dwh" and spark.range(2).count() == 2
