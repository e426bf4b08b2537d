"""Streaming jobs over the captured changes table.

Each job streams the change file of ``data_dir`` until everything available
is consumed (``availableNow``), then returns the maintained result. Running
it again with the same ``out_dir`` resumes from the query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from condmon.plans.stored_orders import store_work_orders
from condmon.sinks import fs, table
from condmon.sources import read_table
from condmon.streaming import changes as S
from condmon.streaming.escalation import ESCALATION, start_escalation
from condmon.workspace import new_work_dir

CHANGE_FILE = "mncw_increment.parquet"


def _changes(spark, data_dir, file_glob=CHANGE_FILE, max_files=None):
    """The stream of the change table, which may be a file or a folder of files."""
    folder = f"{data_dir}/{file_glob}"
    if file_glob == CHANGE_FILE and fs.is_folder(spark, folder):
        return S.read_changes(spark, folder, None, max_files)
    return S.read_changes(spark, data_dir, file_glob, max_files)


def stream_work_order_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    source_dir: str | None = None, file_glob: str | None = CHANGE_FILE, max_files: int | None = None,
) -> DataFrame:
    """Stored work orders kept current by the change stream."""
    folder = out_dir or new_work_dir(spark, "stream-upsert")
    path = f"{folder}/work_orders"
    if not table.exists(spark, path):
        store_work_orders(read_table(spark, data_dir, "mmat_mncw"), path)
    stream = _changes(spark, source_dir or data_dir, file_glob, max_files)
    S.start_work_order_upsert(stream, path, f"{folder}/_checkpoint").awaitTermination()
    return S.current_work_orders(spark, path)


def stream_daily_recheck_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    source_dir: str | None = None, file_glob: str | None = CHANGE_FILE, max_files: int | None = None,
) -> DataFrame:
    """Daily OK / not-OK change counts, late changes ignored."""
    folder = out_dir or new_work_dir(spark, "stream-counts")
    stream = _changes(spark, source_dir or data_dir, file_glob, max_files)
    S.start_daily_recheck_counts(stream, f"{folder}/change_log", f"{folder}/_checkpoint").awaitTermination()
    return S.daily_counts(spark, f"{folder}/change_log")


def stream_not_ok_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    source_dir: str | None = None, file_glob: str | None = CHANGE_FILE, max_files: int | None = None,
) -> DataFrame:
    """One alert per captured not-OK recheck."""
    folder = out_dir or new_work_dir(spark, "stream-alerts")
    stream = _changes(spark, source_dir or data_dir, file_glob, max_files)
    S.start_not_ok_alerts(stream, f"{folder}/alerts", f"{folder}/_checkpoint").awaitTermination()
    return table.read(spark, f"{folder}/alerts")


def stream_unresolved_failures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    source_dir: str | None = None, file_glob: str | None = CHANGE_FILE, max_files: int | None = None,
) -> DataFrame:
    """Not-OK rechecks that no OK recheck of the checkpoint followed within 48 hours.

    Unlike for the other streams, files must arrive in order of ``chg_seq``.
    """
    folder = out_dir or new_work_dir(spark, "stream-escalations")
    stream = _changes(spark, source_dir or data_dir, file_glob, max_files)
    start_escalation(stream, f"{folder}/escalated", f"{folder}/_checkpoint").awaitTermination()
    return S.read_log(spark, f"{folder}/escalated", ESCALATION)
