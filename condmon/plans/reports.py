"""The recheck reports.

* :func:`recheck_daily_report` - every OK and not-OK recheck of the shops in
  force at the run instant, with department, equipment and checkpoint names.
* :func:`ok_report_for_requests` - the form report of OK rechecks, for any
  number of parameter sets (requests) in one job, numbered 1..N per request.
* :func:`recheck_ok_report` - the same for one parameter set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condmon.functions.columns import (
    OK_STATUS,
    as_timestamp,
    is_reported,
    report_date,
    report_type,
    scrub_breaks,
    shop_code,
    sql_like_or_all,
    technique_letter,
)
from condmon.operators.lookups import unique_name_lookup
from condmon.operators.sections import active_sections, in_force_on_day, midnight
from condmon.operators.serial import serial_number

#: Reading columns of the report: (report name, work order column).
PRE_READINGS = [
    ("PRE_MOTOR_JT_1", "mncw_chk1_freq1"),
    ("PRE_DRIVEN_EQUIPMENT_JT_2", "mncw_chk1_freq2"),
    ("PRE_JT_3", "mncw_chk1_freq3"),
    ("PRE_JT_4", "mncw_chk1_freq4"),
    ("PRE_JT_5", "mncw_chk1_freq5"),
    ("PRE_JT_6", "mncw_chk1_freq6"),
]
POST_READINGS = [
    ("POST_MOTOR_JT_1", "mncw_chk2_freq1"),
    ("POST_DRIVEN_EQUIPMENT_JT_2", "mncw_chk2_freq2"),
    ("POST_JT_3", "mncw_chk2_freq3"),
    ("POST_JT_4", "mncw_chk2_freq4"),
    ("POST_JT_5", "mncw_chk2_freq5"),
    ("POST_JT_6", "mncw_chk2_freq6"),
]

#: Columns of the daily report, in order.
DAILY_REPORT_COLUMNS = [
    "COMPANY_CODE",
    "DEPARTMENT",
    "DONE_DATE",
    "GROUP",
    "REPORT_TYPE",
    "WORK_ORDER_NO",
    "SHOP",
    "EQUIPMENT_CODE",
    "EQUIPMENT_NAME",
    "ELEMENT_CODE",
    "ELEMENT_NAME",
    *[n for n, _ in PRE_READINGS],
    "PRE_HEALTH_CONDITION",
    "PRE_CHECKING_DATE",
    *[n for n, _ in POST_READINGS],
    "POST_HEALTH_CONDITION",
    "POST_CHECKING_DATE",
    "WORK_DONE_DETAIL",
    "ACTION_TAKEN_DATE",
    "MAN_HOURS",
    "REMARKS",
]

#: Columns of the OK form report, in order (SNO first).
OK_REPORT_COLUMNS = [
    "SNO",
    "WORK_ORDER_NO",
    "SHOP",
    "EQUIPMENT_CODE",
    "EQUIPMENT_NAME",
    "ELEMENT_CODE",
    "ELEMENT_NAME",
    *[n for n, _ in PRE_READINGS],
    "PRE_HEALTH_CONDITION",
    "PRE_CHECKING_DATE",
    *[n for n, _ in POST_READINGS],
    "POST_HEALTH_CONDITION",
    "POST_CHECKING_DATE",
    "WORK_DONE_DETAIL",
    "ACTION_TAKEN_DATE",
    "MAN_HOURS",
    "REMARKS",
]


def _readings(pairs):
    return [F.col(src).alias(name) for name, src in pairs]


def recheck_daily_report(
    work_orders: DataFrame,
    sections: DataFrame,
    equipment: DataFrame,
    checkpoints: DataFrame,
    as_of,
) -> DataFrame:
    """Daily report of OK and not-OK rechecks in shop sections active at ``as_of``.

    A work order pairs with every active section row of its company and shop
    (no section: dropped), with every equipment row and every checkpoint row
    of its keys (none: NULL name). The result holds distinct rows, so the
    dimensions are first reduced to distinct (key, output value) pairs; this
    keeps the joined sides small without changing the result.
    """
    in_force = active_sections(sections, as_of)
    return daily_report_rows(work_orders, in_force, equipment, checkpoints).distinct()


def _names_by_machine(equipment: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Each machine's different names, and those of its checkpoints with their codes.

    Work orders find both in one join, so their long rows are moved once.
    """
    name, element = scrub_breaks("mneq_desc"), scrub_breaks("mnec_chkpoint_desc")
    machines = equipment.select(
        F.col("mneq_comp_code").alias("_comp"), F.col("mneq_code").alias("_machine"), F.struct(name.alias("name")).alias("_equipment")
    )
    elements = checkpoints.select(
        F.col("mnec_comp_code").alias("_comp"),
        F.col("mnec_mneq_code").alias("_machine"),
        F.struct(F.col("mnec_chkpoint_code").alias("code"), element.alias("name")).alias("_elements"),
    )
    return (
        machines.unionByName(elements, allowMissingColumns=True)
        .dropna(subset=["_comp", "_machine"])
        .groupBy("_comp", "_machine")
        .agg(F.collect_set("_equipment").alias("_equipment"), F.collect_set("_elements").alias("_elements"))
    )


def daily_report_rows(
    work_orders: DataFrame, sections: DataFrame, equipment: DataFrame, checkpoints: DataFrame, **more: Column
) -> DataFrame:
    """Rows of the daily report for the given sections, repeated rows included.

    ``more`` adds columns computed from further columns of the work orders and
    sections.
    """
    wo = work_orders.where(is_reported("mncw_status")).withColumn(
        "_shop", shop_code("mncw_mneq_code")
    )
    sec = sections.select(
        F.col("mndp_comp_code").alias("_sec_comp"),
        F.col("mndp_code").alias("_sec_code"),
        F.col("mndp_dept_code").alias("DEPARTMENT"),
        *[c for c in sections.columns if not c.startswith("mndp_")],
    ).distinct()
    joined = (
        wo.join(
            sec,
            (F.col("mncw_comp_code") == F.col("_sec_comp")) & (F.col("_shop") == F.col("_sec_code")),
            "inner",
        )
        .join(
            _names_by_machine(equipment, checkpoints),
            (F.col("mncw_comp_code") == F.col("_comp")) & (F.col("mncw_mneq_code") == F.col("_machine")),
            "left",
        )
        .withColumn("_own", F.filter("_elements", lambda e: e["code"] == F.col("mncw_mnec_chkpoint_code")))
        .withColumn("_equipment", F.explode_outer("_equipment"))
        .withColumn("_own", F.explode_outer("_own"))
        .withColumns({"EQUIPMENT_NAME": F.col("_equipment.name"), "ELEMENT_NAME": F.col("_own.name")})
    )
    return joined.select(
        F.col("mncw_comp_code").alias("COMPANY_CODE"),
        F.col("DEPARTMENT"),
        F.col("mncw_done_on").alias("DONE_DATE"),
        F.col("mncw_group").alias("GROUP"),
        report_type("mncw_status").alias("REPORT_TYPE"),
        F.col("mncw_work_order_no").alias("WORK_ORDER_NO"),
        F.col("_shop").alias("SHOP"),
        F.col("mncw_mneq_code").alias("EQUIPMENT_CODE"),
        F.col("EQUIPMENT_NAME"),
        F.col("mncw_mnec_chkpoint_code").alias("ELEMENT_CODE"),
        F.col("ELEMENT_NAME"),
        *_readings(PRE_READINGS),
        F.col("mncw_hth_chk1").alias("PRE_HEALTH_CONDITION"),
        F.col("mncw_start_time").alias("PRE_CHECKING_DATE"),
        *_readings(POST_READINGS),
        F.col("mncw_hth_chk2").alias("POST_HEALTH_CONDITION"),
        F.col("mncw_close_date").alias("POST_CHECKING_DATE"),
        F.col("mncw_work_done_details").alias("WORK_DONE_DETAIL"),
        F.col("mncw_end_time").alias("ACTION_TAKEN_DATE"),
        F.col("mncw_man_hours").alias("MAN_HOURS"),
        F.col("mncw_remarks").alias("REMARKS"),
        *[column.alias(name) for name, column in more.items()],
    )


def with_year_month(report: DataFrame) -> DataFrame:
    """Add partition columns YEAR ('2024') and MONTH ('07') of DONE_DATE."""
    return report.withColumn("YEAR", F.lpad(F.year("DONE_DATE").cast("string"), 4, "0")).withColumn(
        "MONTH", F.lpad(F.month("DONE_DATE").cast("string"), 2, "0")
    )


#: Columns of a request (parameter set) of the OK form report.
REQUEST_COLUMNS = [
    "req_id",
    "req_comp_code",
    "req_from_date",
    "req_to_date",
    "req_group",
    "req_department",
    "req_section",
    "req_technique",
    "req_run_at",
]


def _request_shops(requests: DataFrame, sections: DataFrame) -> DataFrame:
    """(req_id, shop) of the sections each request accepts on its run day."""
    day = midnight(F.col("req_run_at"))
    return (
        requests.join(sections, F.col("mndp_comp_code") == F.col("req_comp_code"), "inner")
        .where(
            in_force_on_day(F.col("mndp_start_date"), F.col("mndp_close_date"), day)
            & sql_like_or_all(F.col("mndp_dept_code"), F.col("req_department"))
            & sql_like_or_all(F.col("mndp_code"), F.col("req_section"))
        )
        .select(F.col("req_id").alias("_rs_req"), F.col("mndp_code").alias("_rs_shop"))
        .distinct()
    )


def _match_requests(wo: DataFrame, requests: DataFrame) -> DataFrame:
    """Pair each OK work order with every request whose filters it passes.

    A request is expanded over the months of its date range and joined on
    company and month, so an order only meets requests for its own month.
    """
    done_month = F.trunc(F.col("mncw_done_on").cast("date"), "month")
    months = F.sequence(
        F.trunc(F.col("req_from_date").cast("date"), "month"),
        F.trunc(F.col("req_to_date").cast("date"), "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    by_month = requests.where(F.col("req_from_date") <= F.col("req_to_date")).withColumn(
        "_req_month", F.explode(months)
    )
    return (
        wo.join(
            by_month,
            (F.col("mncw_comp_code") == F.col("req_comp_code")) & (done_month == F.col("_req_month")),
            "inner",
        )
        .where(
            (F.col("mncw_done_on") >= F.col("req_from_date"))
            & (F.col("mncw_done_on") <= F.col("req_to_date"))
            & sql_like_or_all(F.col("mncw_group"), F.col("req_group"))
            & sql_like_or_all(F.col("_tech"), F.col("req_technique"))
        )
        .drop("_req_month")
    )


def ok_report_for_requests(
    work_orders: DataFrame,
    sections: DataFrame,
    equipment: DataFrame,
    checkpoints: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """The OK recheck form report for every request, numbered 1..N per request.

    A request names a company, an inclusive done-date range, LIKE patterns (or
    ``ALL``) for group, department, section and technique letter, and a run
    instant whose midnight decides which sections are in force. ``ALL`` still
    drops a NULL group and a method code without a fifth character; a NULL
    parameter matches nothing. The section test never multiplies rows. Names
    come from :func:`unique_name_lookup`.
    """
    numbered = serial_number(
        form_report_rows(work_orders, sections, equipment, checkpoints, requests),
        order_cols=["_done_on", *OK_REPORT_COLUMNS[1:]],
        partition_cols=["req_id"],
    )
    return numbered.select("req_id", *OK_REPORT_COLUMNS)


def form_report_rows(
    work_orders: DataFrame,
    sections: DataFrame,
    equipment: DataFrame,
    checkpoints: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Rows of the OK form report of every request, not yet numbered."""
    req = requests.select(*REQUEST_COLUMNS)
    wo = work_orders.where(F.col("mncw_status") == F.lit(OK_STATUS)).select(
        "mncw_comp_code",
        "mncw_work_order_no",
        "mncw_mneq_code",
        "mncw_mnec_chkpoint_code",
        "mncw_group",
        "mncw_done_on",
        "mncw_start_time",
        "mncw_end_time",
        "mncw_close_date",
        "mncw_hth_chk1",
        "mncw_hth_chk2",
        *[src for _, src in PRE_READINGS + POST_READINGS],
        "mncw_man_hours",
        "mncw_work_done_details",
        "mncw_remarks",
        shop_code("mncw_mneq_code").alias("_shop"),
        technique_letter("mncw_mnef_mncm_code").alias("_tech"),
    )
    pairs = _match_requests(wo, req)
    shops = _request_shops(req, sections)
    kept = pairs.join(
        shops,
        (F.col("req_id") == F.col("_rs_req")) & (F.col("_shop") == F.col("_rs_shop")),
        "left_semi",
    )
    eq = unique_name_lookup(
        equipment, ["mneq_comp_code", "mneq_code"], "mneq_desc", "EQUIPMENT_NAME"
    )
    cp = unique_name_lookup(
        checkpoints,
        ["mnec_comp_code", "mnec_mneq_code", "mnec_chkpoint_code"],
        "mnec_chkpoint_desc",
        "ELEMENT_NAME",
    )
    named = kept.join(
        eq,
        (F.col("mncw_comp_code") == F.col("mneq_comp_code"))
        & (F.col("mncw_mneq_code") == F.col("mneq_code")),
        "left",
    ).join(
        cp,
        (F.col("mncw_comp_code") == F.col("mnec_comp_code"))
        & (F.col("mncw_mneq_code") == F.col("mnec_mneq_code"))
        & (F.col("mncw_mnec_chkpoint_code") == F.col("mnec_chkpoint_code")),
        "left",
    )
    return named.select(
        F.col("req_id"),
        F.col("mncw_done_on").alias("_done_on"),
        F.col("mncw_work_order_no").alias("WORK_ORDER_NO"),
        F.col("_shop").alias("SHOP"),
        F.col("mncw_mneq_code").alias("EQUIPMENT_CODE"),
        F.col("EQUIPMENT_NAME"),
        F.col("mncw_mnec_chkpoint_code").alias("ELEMENT_CODE"),
        F.col("ELEMENT_NAME"),
        *_readings(PRE_READINGS),
        F.col("mncw_hth_chk1").alias("PRE_HEALTH_CONDITION"),
        report_date("mncw_start_time").alias("PRE_CHECKING_DATE"),
        *_readings(POST_READINGS),
        F.col("mncw_hth_chk2").alias("POST_HEALTH_CONDITION"),
        report_date("mncw_close_date").alias("POST_CHECKING_DATE"),
        F.col("mncw_work_done_details").alias("WORK_DONE_DETAIL"),
        F.col("mncw_end_time").alias("ACTION_TAKEN_DATE"),
        F.col("mncw_man_hours").alias("MAN_HOURS"),
        F.col("mncw_remarks").alias("REMARKS"),
    )


def report_request(
    spark,
    company: str,
    from_date,
    to_date,
    group: str = "ALL",
    department: str = "ALL",
    section: str = "ALL",
    technique: str = "ALL",
    run_at=None,
    req_id: int = 1,
    user: str | None = None,
) -> DataFrame:
    """A one-row request frame holding the parameters of one form report."""
    if run_at is None:
        raise ValueError("run_at is required; the report never reads the clock")
    row = spark.range(1).select(
        F.lit(req_id).cast("long").alias("req_id"),
        F.lit(user).cast("string").alias("req_user"),
        F.lit(company).cast("string").alias("req_comp_code"),
        as_timestamp(from_date).alias("req_from_date"),
        as_timestamp(to_date).alias("req_to_date"),
        F.lit(group).cast("string").alias("req_group"),
        F.lit(department).cast("string").alias("req_department"),
        F.lit(section).cast("string").alias("req_section"),
        F.lit(technique).cast("string").alias("req_technique"),
        as_timestamp(run_at).alias("req_run_at"),
    )
    return row


def recheck_ok_report(
    work_orders: DataFrame,
    sections: DataFrame,
    equipment: DataFrame,
    checkpoints: DataFrame,
    request: DataFrame,
) -> DataFrame:
    """The OK recheck form report for a one-request frame (see :func:`report_request`)."""
    return ok_report_for_requests(work_orders, sections, equipment, checkpoints, request).drop(
        "req_id"
    )


def named_outputs(tables, as_of) -> dict[str, DataFrame]:
    """The report outputs built from named input tables.

    ``tables`` maps input names (``mmat_mncw``, ``mmat_mndp``, ``mmat_mneq``,
    ``mmat_mnec``) to DataFrames; the result maps output names to report
    DataFrames, ready for :func:`condmon.sinks.refresh.refresh_outputs`.
    More outputs are added by adding entries here.
    """
    return {
        "recheck_daily_report": recheck_daily_report(
            tables["mmat_mncw"], tables["mmat_mndp"], tables["mmat_mneq"], tables["mmat_mnec"], as_of
        ),
    }
