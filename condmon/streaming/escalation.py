"""Escalates failed rechecks that stay unresolved, as changes stream in.

The clock is the latest capture time seen so far, in order of ``chg_seq``. A
not-OK recheck is escalated once the clock reaches its deadline, unless an OK
recheck of the same checkpoint came first.

Between micro-batches only the failures still waiting are kept, and one row with
the last number and the clock. Those rows stand for all changes before them: read
together with the next changes, they give what the whole history would give. So a
micro-batch costs as much as its changes and the waiting failures.

Changes must arrive in order of ``chg_seq``, in batches of any size. Changes sent
again may arrive at any time; they have no effect.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condmon.functions.columns import is_not_ok, is_ok
from condmon.operators.sequence import events_around_in_key, max_before
from condmon.sinks import table

CHECKPOINT = ["company_code", "equipment_code", "element_code"]
CHANGE = ["chg_seq", "chg_at", "company_code", "work_order_no", "equipment_code", "element_code", "status"]
ESCALATION = (
    "chg_seq long, chg_at timestamp_ntz, company_code string, work_order_no string, "
    "equipment_code string, element_code string, escalated_at timestamp_ntz"
)
#: Changes of one checkpoint that are put in order together, as a range of numbers.
NUMBERS_TOGETHER = 1_000_000


def followed_failures(changes: DataFrame, wait: timedelta) -> DataFrame:
    """Each failure of ``changes`` with ``escalated_at`` and whether it is ``resolved``.

    ``changes`` has the columns ``CHANGE``, one row for each ``chg_seq``.
    A failure has no NULL in ``CHECKPOINT``. ``escalated_at`` is NULL
    while the clock is before the deadline, and where an OK recheck came first.
    """
    timed = max_before(changes, "chg_seq", "chg_at", out="earlier")
    timed = timed.withColumn("clock", F.greatest("chg_at", "earlier"))

    rechecks = timed.where(is_ok("status") | is_not_ok("status")).dropna(subset=CHECKPOINT)
    passed = F.when(is_ok("status"), F.struct("chg_seq"))
    part = F.floor(F.col("chg_seq") / NUMBERS_TOGETHER)
    failures = events_around_in_key(rechecks, CHECKPOINT, ["chg_seq"], passed, part).where(is_not_ok("status"))
    failures = failures.select(
        *CHANGE, "clock", F.col("after.chg_seq").alias("passed_seq"), (F.col("chg_at") + F.lit(wait)).alias("deadline")
    )

    # Deadlines and advances of the clock in one order of time: each deadline is
    # reached at the next advance.
    advances = timed.where(F.col("earlier").isNull() | (F.col("chg_at") > F.col("earlier")))
    moments = failures.withColumns({"time": F.col("deadline"), "advance": F.lit(0)}).unionByName(
        advances.select(F.col("clock").alias("time"), F.lit(1).alias("advance"), F.col("chg_seq").alias("reached_seq")),
        allowMissingColumns=True,
    )
    reached = F.when(F.col("advance") == 1, F.struct("time", "reached_seq"))
    hour = F.date_trunc("hour", "time")
    found = events_around_in_key(moments.withColumn("all", F.lit(0)), ["all"], ["time", "advance"], reached, hour)
    # A change captured late may be past its deadline when it arrives.
    late = F.col("clock") >= F.col("deadline")
    in_time = ~late & (F.col("passed_seq") <= F.col("after.reached_seq"))
    return found.where("advance = 0").select(
        *CHANGE,
        F.when(late, F.col("clock")).when(~F.coalesce(in_time, F.lit(False)), F.col("after.time")).alias("escalated_at"),
        (~late & F.col("passed_seq").isNotNull()).alias("resolved"),
    )


def start_escalation(
    stream: DataFrame, path: str, checkpoint: str, wait: timedelta = timedelta(hours=48), available_now: bool = True
):
    """Append each escalated failure once to the table at ``path``; the failures
    still waiting are in the table ``<path>_waiting``."""
    waiting_path = f"{path}_waiting"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        changes = batch.dropDuplicates(["chg_seq"]).select(
            "chg_seq",
            "chg_at",
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_work_order_no").alias("work_order_no"),
            F.col("mncw_mneq_code").alias("equipment_code"),
            F.col("mncw_mnec_chkpoint_code").alias("element_code"),
            F.col("mncw_status").alias("status"),
        )
        if table.exists(spark, waiting_path):
            before = table.read(spark, waiting_path)
            last = before.agg(F.max("chg_seq")).first()[0]
            changes = changes.where(F.col("chg_seq") > last)
            if changes.isEmpty():
                return
            changes = changes.unionByName(before)
        elif changes.isEmpty():
            return
        changes = changes.persist()
        failures = followed_failures(changes, wait).persist()
        try:
            _add_new(failures.where("escalated_at IS NOT NULL").drop("status", "resolved"), path)
            waiting = failures.where("escalated_at IS NULL AND NOT resolved").select(*CHANGE)
            clock = changes.agg(F.max("chg_seq").alias("chg_seq"), F.max("chg_at").alias("chg_at"))
            table.replace(waiting.unionByName(clock, allowMissingColumns=True), waiting_path)
        finally:
            failures.unpersist()
            changes.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _add_new(escalated: DataFrame, path: str) -> None:
    """Append escalations, but for those that a stopped run of the same batch has added."""
    spark = escalated.sparkSession
    if table.exists(spark, path):
        first, last = escalated.agg(F.min("chg_seq"), F.max("chg_seq")).first()
        if first is None:
            return
        known = table.read(spark, path).where(F.col("chg_seq").between(first, last)).select("chg_seq")
        escalated = escalated.join(known, "chg_seq", "left_anti")
    table.append(escalated, path, manifest=False)
