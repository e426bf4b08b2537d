"""Work-order level views: business names, decoded codes, unpivoted readings,
name lookups and the active-shop filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condmon.functions.columns import (
    as_timestamp,
    scrub_breaks,
    shop_code,
    technique_code,
    technique_label,
    technique_letter,
    vibration_band,
)
from condmon.operators.lookups import unique_name_lookup
from condmon.operators.sections import in_force_on_day, midnight


def work_order_details(work_orders: DataFrame) -> DataFrame:
    """Every work order row under business column names, including the
    analysis, countermeasure, present status and technique code that the
    reports leave out."""
    return work_orders.select(
        F.col("mncw_comp_code").alias("COMPANY_CODE"),
        F.col("mncw_done_on").alias("MNCW_DONE_ON"),
        F.col("mncw_group").alias("GROUP"),
        F.col("mncw_status").alias("MNCW_STATUS"),
        shop_code("mncw_mneq_code").alias("SHOP"),
        F.col("mncw_mneq_code").alias("EQUIPMENT_CODE"),
        F.col("mncw_hth_chk1").alias("HEALTH_CONDITION1"),
        F.col("mncw_hth_chk2").alias("HEALTH_CONDITION2"),
        F.col("mncw_mnec_chkpoint_code").alias("ELEMENT"),
        F.col("mncw_chk1_freq1").alias("MOTOR1"),
        F.col("mncw_chk1_freq2").alias("DRIVEN_EQUIPMENT1"),
        F.col("mncw_chk1_freq3").alias("MNCW_CHK1_FREQ3"),
        F.col("mncw_chk1_freq4").alias("MNCW_CHK1_FREQ4"),
        F.col("mncw_chk1_freq5").alias("MNCW_CHK1_FREQ5"),
        F.col("mncw_chk1_freq6").alias("MNCW_CHK1_FREQ6"),
        F.col("mncw_chk2_freq1").alias("MOTOR2"),
        F.col("mncw_chk2_freq2").alias("DRIVEN_EQUIPMENT2"),
        F.col("mncw_chk2_freq3").alias("MNCW_CHK2_FREQ3"),
        F.col("mncw_chk2_freq4").alias("MNCW_CHK2_FREQ4"),
        F.col("mncw_chk2_freq5").alias("MNCW_CHK2_FREQ5"),
        F.col("mncw_chk2_freq6").alias("MNCW_CHK2_FREQ6"),
        scrub_breaks("mncw_analysis").alias("ANALYSIS"),
        scrub_breaks("mncw_countermeasure1").alias("COUNTER_MEASURE"),
        F.col("mncw_start_time").alias("CHECKING_DATE1"),
        F.col("mncw_close_date").alias("CHECKING_DATE2"),
        F.col("mncw_hth_chk2").alias("PRESENT_STATUS"),
        F.col("mncw_remarks").alias("REMARKS"),
        F.col("mncw_end_time").alias("MNCW_END_TIME"),
        F.col("mncw_man_hours").alias("HOURS"),
        F.col("mncw_work_done_details").alias("WORKDONE"),
        F.col("mncw_work_order_no").alias("MNCW_WORK_ORDER_NO"),
        technique_code("mncw_mnef_mncm_code").alias("MNCM_CODE"),
    )


def technique_labels(work_orders: DataFrame) -> DataFrame:
    """Each distinct method code with its technique letter, label and usage."""
    counts = work_orders.groupBy("mncw_mnef_mncm_code").agg(F.count(F.lit(1)).alias("work_orders"))
    letter = technique_letter("mncw_mnef_mncm_code")
    return counts.select(
        "mncw_mnef_mncm_code",
        letter.alias("technique_code"),
        technique_label(letter).alias("technique_label"),
        "work_orders",
    )


def readings_unpivot(work_orders: DataFrame) -> DataFrame:
    """One row per non-NULL reading: phase PRE/POST, position 1-6, severity band."""
    entries = []
    for phase, check in (("PRE", 1), ("POST", 2)):
        for pos in range(1, 7):
            entries.append(
                F.struct(
                    F.lit(phase).alias("phase"),
                    F.lit(pos).alias("position"),
                    F.col(f"mncw_chk{check}_freq{pos}").alias("reading"),
                )
            )
    exploded = work_orders.select(
        "mncw_comp_code",
        "mncw_work_order_no",
        "mncw_mnef_mncm_code",
        F.inline(F.array(*entries)),
    ).where(F.col("reading").isNotNull())
    return exploded.select(
        "mncw_comp_code",
        "mncw_work_order_no",
        "mncw_mnef_mncm_code",
        "phase",
        "position",
        "reading",
        vibration_band("reading").alias("band"),
    )


def equipment_name_lookup(work_orders: DataFrame, equipment: DataFrame) -> DataFrame:
    """Each work order's (company, equipment) with its unambiguous name or NULL."""
    keys = (
        work_orders.select(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_mneq_code").alias("equipment_code"),
        )
        .where(F.col("company_code").isNotNull() & F.col("equipment_code").isNotNull())
        .distinct()
    )
    names = unique_name_lookup(equipment, ["mneq_comp_code", "mneq_code"], "mneq_desc", "equipment_name")
    return keys.join(
        names,
        (F.col("company_code") == F.col("mneq_comp_code")) & (F.col("equipment_code") == F.col("mneq_code")),
        "left",
    ).select("company_code", "equipment_code", "equipment_name")


def checkpoint_name_lookup(work_orders: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Each work order's (company, equipment, checkpoint) with its unambiguous name or NULL."""
    keys = (
        work_orders.select(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_mneq_code").alias("equipment_code"),
            F.col("mncw_mnec_chkpoint_code").alias("element_code"),
        )
        .where(
            F.col("company_code").isNotNull()
            & F.col("equipment_code").isNotNull()
            & F.col("element_code").isNotNull()
        )
        .distinct()
    )
    names = unique_name_lookup(
        checkpoints,
        ["mnec_comp_code", "mnec_mneq_code", "mnec_chkpoint_code"],
        "mnec_chkpoint_desc",
        "element_name",
    )
    return keys.join(
        names,
        (F.col("company_code") == F.col("mnec_comp_code"))
        & (F.col("equipment_code") == F.col("mnec_mneq_code"))
        & (F.col("element_code") == F.col("mnec_chkpoint_code")),
        "left",
    ).select("company_code", "equipment_code", "element_code", "element_name")


def work_orders_in_active_shops(work_orders: DataFrame, sections: DataFrame, run_day) -> DataFrame:
    """Work order rows whose shop is a section of their company in force at
    midnight of ``run_day`` with a department. A semi-join: never multiplies."""
    day = midnight(as_timestamp(run_day))
    shops = sections.where(
        F.col("mndp_dept_code").isNotNull()
        & in_force_on_day(F.col("mndp_start_date"), F.col("mndp_close_date"), day)
    ).select(F.col("mndp_comp_code").alias("_s_comp"), F.col("mndp_code").alias("_s_code"))
    return work_orders.join(
        shops,
        (F.col("mncw_comp_code") == F.col("_s_comp"))
        & (shop_code("mncw_mneq_code") == F.col("_s_code")),
        "left_semi",
    )
