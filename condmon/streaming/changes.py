"""Streaming consumers of captured work order changes.

Changes arrive as Parquet files with the capture columns (``chg_seq``,
``chg_at``, ``chg_op``) and the work order columns. A micro-batch only appends
its changes to a versioned table (:mod:`condmon.sinks.table`), so its cost does
not depend on what is stored. Readers combine the changes: each ``chg_seq`` counts
once, however often it was sent or a batch was repeated, and the order of arrival
does not matter.

Progress (which files were consumed) lives in the query's checkpoint
folder, so a stopped query resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from condmon.functions.columns import is_not_ok, is_ok, is_reported, phase_max, seconds_between
from condmon.operators.sequence import max_before
from condmon.plans.stored_orders import APPLIED_SEQ, latest_changes, merge, merge_changes
from condmon.sinks import table
from condmon.sources.schemas import INCREMENT
from condmon.sources.tables import check_schema

POST = [f"mncw_chk2_freq{i}" for i in range(1, 7)]


def read_changes(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of change files in ``folder`` (optionally only names matching
    ``file_glob``), read under the declared change schema."""
    reader = spark.readStream.schema(INCREMENT)
    batch_reader = spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
        batch_reader = batch_reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    check_schema("changes", INCREMENT, batch_reader.parquet(folder).schema)
    return reader.parquet(folder)


def _append(stream: DataFrame, path: str, checkpoint: str, available_now: bool):
    """Append each micro-batch to the table at ``path``."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        table.append(batch, path, manifest=False)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_log(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The appended rows; none before the first batch."""
    return table.read(spark, path) if table.exists(spark, path) else spark.createDataFrame([], schema)


def start_work_order_upsert(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Log the change stream for the work orders stored at ``path``
    (:func:`condmon.plans.stored_orders.store_work_orders`)."""
    return _append(stream, f"{path}_changes", checkpoint, available_now)


def current_work_orders(spark: SparkSession, path: str) -> DataFrame:
    """The stored work orders with all changes that have streamed in."""
    changes = latest_changes(read_log(spark, f"{path}_changes", INCREMENT))
    return merge(table.read(spark, path), changes).drop(APPLIED_SEQ)


def compact_work_orders(spark: SparkSession, path: str) -> table.Version:
    """Merge the streamed changes into the stored work orders, so that readers
    have less to combine. The log stays: its changes have no further effect."""
    return merge_changes(read_log(spark, f"{path}_changes", INCREMENT), path)


def start_not_ok_alerts(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append one alert per change recording a not-OK recheck.

    Alerts already in the table are found by ``chg_seq``; only files with
    numbers in the range of the batch are read for that.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.where(is_not_ok("mncw_status")).dropDuplicates(["chg_seq"]).select(
            "chg_seq",
            "chg_at",
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_work_order_no").alias("work_order_no"),
            F.col("mncw_mneq_code").alias("equipment_code"),
            F.col("mncw_mnec_chkpoint_code").alias("element_code"),
            F.col("mncw_hth_chk2").alias("post_health"),
            phase_max(POST).alias("post_max"),
        )
        if table.exists(spark, path):
            first, last = new.agg(F.min("chg_seq"), F.max("chg_seq")).first()
            if first is None:
                return
            known = table.read(spark, path).where(F.col("chg_seq").between(first, last)).select("chg_seq")
            new = new.join(known, "chg_seq", "left_anti")
        table.append(new, path, manifest=False)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


COUNTED = "chg_seq long, mncw_done_on timestamp_ntz, mncw_status string"


def start_daily_recheck_counts(stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True):
    """Log what :func:`daily_counts` needs of each change."""
    return _append(stream.select("chg_seq", "mncw_done_on", "mncw_status"), log_path, checkpoint, available_now)


def daily_counts(spark: SparkSession, log_path: str, late_seconds: int = 2 * 86400) -> DataFrame:
    """Daily OK / not-OK counts of the logged changes.

    A change is counted when its done date is set, its status is reported and
    its done date is not more than ``late_seconds`` before the greatest done
    date of all changes with a smaller sequence number.
    """
    changes = read_log(spark, log_path, COUNTED).dropDuplicates(["chg_seq"])
    scanned = max_before(changes, "chg_seq", "mncw_done_on", out="_prev_max")
    late = seconds_between(F.col("mncw_done_on"), F.col("_prev_max")) > F.lit(float(late_seconds))
    counted = F.col("mncw_done_on").isNotNull() & is_reported("mncw_status") & ~F.coalesce(late, F.lit(False))
    ok = is_ok("mncw_status").cast("long")
    return (
        scanned.where(counted)
        .groupBy(F.col("mncw_done_on").cast("date").alias("done_day"))
        .agg(F.sum(ok).alias("ok_changes"), F.sum(1 - ok).alias("not_ok_changes"))
    )
