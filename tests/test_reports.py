"""The daily recheck report and the OK form report against SQL references."""

from __future__ import annotations

import pytest

from condmon.jobs import reports as J


def test_daily_report_columns(spark, sf0001):
    df = J.recheck_daily_report(spark, sf0001)
    assert len(df.columns) == 31
    assert df.schema["DONE_DATE"].dataType.simpleString() == "timestamp_ntz"
    assert df.schema["MAN_HOURS"].dataType.simpleString() == "decimal(10,2)"


def test_numbering_runs_where_workers_cannot_import_the_package(sf0001, tmp_path):
    # Executors may not have this package installed: the Python pass of the
    # serial numbering must not need it.
    import os
    import subprocess
    import sys
    from pathlib import Path

    repo = Path(__file__).resolve().parents[1]
    script = tmp_path / "run.py"
    script.write_text(
        "import sys\n"
        f"sys.path.insert(0, {str(repo)!r})\n"
        "from pyspark.sql import SparkSession\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
        ".config('spark.sql.shuffle.partitions', '4').getOrCreate()\n"
        f"spark.sparkContext.setCheckpointDir({str(tmp_path / 'ckpt')!r})\n"
        "from condmon.jobs.reports import serial_numbered_work_orders\n"
        f"rows = serial_numbered_work_orders(spark, {sf0001!r}).select('SNO').collect()\n"
        "assert sorted(r.SNO for r in rows) == list(range(1, len(rows) + 1))\n"
        "print('numbered', len(rows))\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "numbered" in out.stdout


def test_work_orders_find_all_names_in_one_join(spark, sf0001):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as for tables too large to be sent to every task
    try:
        plan = J.recheck_daily_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert plan.count("SortMergeJoin") == 2  # shop sections, names
