"""Machines behind work orders: corrected equipment codes and a record of each machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condmon.functions.columns import as_timestamp, is_reported, scrub_breaks
from condmon.plans.analytics import CHECKPOINT_KEY

MACHINE = ["company_code", "equipment_code"]
#: Column of corrected work orders with the equipment code as received.
RECEIVED_CODE = "mncw_mneq_code_received"


def _machines(equipment: DataFrame) -> DataFrame:
    return equipment.select(F.col("mneq_comp_code").alias("company_code"), F.col("mneq_code").alias("equipment_code"), "mneq_desc")


def _plain(code: str) -> Column:
    """The code without outer spaces and with capital letters A to Z."""
    return F.translate(F.trim(code), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _shortened(text: str) -> Column:
    """The text, and the text without each one of its characters.

    Two texts that differ by one character have one of these in common.
    """
    cut = lambda i: F.concat(F.substring(F.col(text), F.lit(1), i), F.substring(F.col(text), i + 2, F.length(text)))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.length(text)), cut))


def code_corrections(work_orders: DataFrame, equipment: DataFrame) -> DataFrame:
    """The machine meant by each equipment code that no machine of the company has.

    Candidates are the company's codes that differ by at most one character, spaces
    around and lower case aside; the nearest ones count. Only a single candidate is
    suggested.
    """
    known = _machines(equipment).select(*MACHINE).dropna().distinct()
    unknown = (
        work_orders.select(
            F.col("mncw_comp_code").alias("company_code"), F.col("mncw_mneq_code").alias("equipment_code"), "mncw_work_order_no"
        )
        .dropna(subset=MACHINE)
        .groupBy(*MACHINE)
        .agg(F.count_distinct("mncw_work_order_no").alias("orders"))
        .join(known, MACHINE, "left_anti")
    )
    targets = known.select("company_code", F.col("equipment_code").alias("candidate"), _plain("equipment_code").alias("_target"))
    # A code has more shortened forms than the table's size tells, so neither side is sent whole.
    parts = targets.withColumn("_part", F.explode(_shortened("_target"))).hint("merge")
    found = (
        unknown.select(*MACHINE, _plain("equipment_code").alias("_code"))
        .withColumn("_part", F.explode(_shortened("_code")))
        .join(parts, ["company_code", "_part"])
        .withColumn("distance", F.levenshtein("_code", "_target").cast("long"))
        .where("distance <= 1")
        .groupBy(*MACHINE, "distance")
        .agg(F.array_sort(F.collect_set("candidate")).alias("candidates"))
        .groupBy(*MACHINE)
        .agg(F.min(F.struct("distance", "candidates")).alias("nearest"))
    )
    candidates = F.coalesce("nearest.candidates", F.array().cast("array<string>"))
    return unknown.join(found, MACHINE, "left").select(
        *MACHINE,
        "orders",
        "nearest.distance",
        candidates.alias("candidates"),
        F.when(F.size(candidates) == 1, candidates[0]).alias("suggested_code"),
    )


def corrected_orders(work_orders: DataFrame, corrections: DataFrame) -> DataFrame:
    """All work orders with suggested equipment codes in place of unknown ones.

    Column ``RECEIVED_CODE`` keeps the code of each work order as received.
    """
    suggested = corrections.where("suggested_code IS NOT NULL").select(
        F.col("company_code").alias("mncw_comp_code"), F.col("equipment_code").alias("mncw_mneq_code"), "suggested_code"
    )
    joined = work_orders.join(suggested, ["mncw_comp_code", "mncw_mneq_code"], "left")
    code = F.coalesce("suggested_code", "mncw_mneq_code").alias("mncw_mneq_code")
    columns = [code if c == "mncw_mneq_code" else F.col(c) for c in work_orders.columns]
    return joined.select(*columns, F.col("mncw_mneq_code").alias(RECEIVED_CODE))


def _names(name: str) -> Column:
    """The different names of a group in order; an empty list if there are none."""
    return F.array_sort(F.collect_set(scrub_breaks(name)))


def equipment_dossier(
    equipment: DataFrame, checkpoints: DataFrame, calendar: DataFrame, work_orders: DataFrame, as_of
) -> DataFrame:
    """One record per machine: its names and checkpoints, each with its names, check
    plan and the verdicts of its latest recheck by ``as_of``."""
    machines = _machines(equipment).dropna(subset=MACHINE).groupBy(*MACHINE).agg(_names("mneq_desc").alias("equipment_names"))
    elements = (
        checkpoints.select(
            F.col("mnec_comp_code").alias("company_code"),
            F.col("mnec_mneq_code").alias("equipment_code"),
            F.col("mnec_chkpoint_code").alias("element_code"),
            "mnec_chkpoint_desc",
        )
        .dropna(subset=CHECKPOINT_KEY)
        .groupBy(*CHECKPOINT_KEY)
        .agg(_names("mnec_chkpoint_desc").alias("element_names"))
    )
    line = F.struct("technique", F.col("interval_days").cast("long").alias("interval_days"), "due_date")
    plans = calendar.groupBy(*CHECKPOINT_KEY).agg(F.array_sort(F.collect_list(line)).alias("plan"))
    latest = (
        work_orders.where(is_reported("mncw_status") & (F.col("mncw_close_date") <= as_timestamp(as_of)))
        .groupBy(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_mneq_code").alias("equipment_code"),
            F.col("mncw_mnec_chkpoint_code").alias("element_code"),
            F.col("mncw_close_date").alias("last_recheck"),
        )
        .agg(F.array_sort(F.collect_set("mncw_hth_chk2")).alias("last_verdicts"))
        .groupBy(*CHECKPOINT_KEY)
        .agg(F.max(F.struct("last_recheck", "last_verdicts")).alias("latest"))
    )
    entry = F.struct(
        "element_code",
        "element_names",
        F.coalesce("plan", F.array().cast("array<struct<technique:string,interval_days:bigint,due_date:date>>")).alias("plan"),
        F.col("latest.last_recheck").alias("last_recheck"),
        F.coalesce("latest.last_verdicts", F.array().cast("array<string>")).alias("last_verdicts"),
    )
    entries = (
        elements.join(plans, CHECKPOINT_KEY, "left")
        .join(latest, CHECKPOINT_KEY, "left")
        .select(*MACHINE, entry.alias("entry"))
    )
    listed = machines.select(*MACHINE).join(entries, MACHINE, "left").groupBy(*MACHINE)
    return machines.join(listed.agg(F.array_sort(F.collect_list("entry")).alias("checkpoints")), MACHINE)
