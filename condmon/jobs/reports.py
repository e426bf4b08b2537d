"""Jobs for the reports, lookups and work-order views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from condmon.jobs import params as P
from condmon.operators.sections import active_sections as _active_sections
from condmon.operators.sections import sections_in_force_on_day
from condmon.operators.serial import serial_number
from condmon.plans import details, export, reports
from condmon.sources import WORK_ORDER_COLUMNS, read_table, read_tables

INPUTS = ("mmat_mncw", "mmat_mndp", "mmat_mneq", "mmat_mnec")


def read_inputs(spark: SparkSession, data_dir: str):
    """The four report inputs: work orders, sections, equipment, checkpoints."""
    t = read_tables(spark, data_dir, INPUTS)
    return t["mmat_mncw"], t["mmat_mndp"], t["mmat_mneq"], t["mmat_mnec"]


def scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each maintenance input, read under its declared schema."""
    frames = [
        read_table(spark, data_dir, name).groupBy().agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in INPUTS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def recheck_daily_report(spark: SparkSession, data_dir: str, as_of=P.AS_OF) -> DataFrame:
    """The daily OK / not-OK recheck report at ``as_of``."""
    return reports.recheck_daily_report(*read_inputs(spark, data_dir), as_of=as_of)


def form_request(spark, company=P.COMPANY, from_date=P.FROM_DATE, to_date=P.TO_DATE,
                 run_at=P.RUN_DAY, **patterns) -> DataFrame:
    """A one-row request frame with the form report's parameters."""
    return reports.report_request(
        spark, company, from_date, to_date, run_at=run_at, **patterns
    )


def recheck_ok_report(
    spark: SparkSession,
    data_dir: str,
    company: str = P.COMPANY,
    from_date=P.FROM_DATE,
    to_date=P.TO_DATE,
    group: str = "ALL",
    department: str = "ALL",
    section: str = "ALL",
    technique: str = "ALL",
    run_at=P.RUN_DAY,
) -> DataFrame:
    """The OK recheck form report for one company, date range and filter set."""
    req = form_request(spark, company, from_date, to_date, run_at, group=group,
                   department=department, section=section, technique=technique)
    return reports.recheck_ok_report(*read_inputs(spark, data_dir), req)


def recheck_ok_report_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The OK form report with group, department, section and technique filters."""
    return recheck_ok_report(spark, data_dir, **P.FILTERED)


def recheck_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted form request's OK report, in one job."""
    requests = read_table(spark, data_dir, "recheck_requests")
    return reports.ok_report_for_requests(*read_inputs(spark, data_dir), requests)


def export_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four banner lines of every submitted request."""
    return export.banner_lines(read_table(spark, data_dir, "recheck_requests"))


def recheck_ok_export_lines(spark: SparkSession, data_dir: str, **request) -> DataFrame:
    """Lines of the OK form report's export file: ``(line_no, line)``."""
    req = form_request(spark, **request)
    rep = reports.ok_report_for_requests(*read_inputs(spark, data_dir), req)
    return export.export_lines(rep, req).select("line_no", "line")


def recheck_requests_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every submitted request's export file: ``(req_id, line_no, line)``."""
    requests = read_table(spark, data_dir, "recheck_requests")
    rep = reports.ok_report_for_requests(*read_inputs(spark, data_dir), requests)
    return export.export_lines(rep, requests)


def active_sections(spark: SparkSession, data_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Distinct section rows in force at ``as_of``."""
    return _active_sections(read_table(spark, data_dir, "mmat_mndp"), as_of)


def active_section_count(spark: SparkSession, data_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Number of distinct section rows in force at ``as_of``."""
    return active_sections(spark, data_dir, as_of).groupBy().agg(
        F.count(F.lit(1)).alias("sections")
    )


def active_sections_on_day(
    spark: SparkSession,
    data_dir: str,
    company: str = P.COMPANY,
    run_day=P.RUN_DAY,
    department: str = "ALL",
    section: str = "ALL",
) -> DataFrame:
    """Distinct shop codes of ``company`` in force at midnight of ``run_day``."""
    sec = sections_in_force_on_day(
        read_table(spark, data_dir, "mmat_mndp"), run_day, company, department, section
    )
    return sec.select("mndp_code").distinct()


def work_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders under business column names."""
    return details.work_order_details(read_table(spark, data_dir, "mmat_mncw"))


def equipment_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unambiguous equipment name of each work order's equipment."""
    return details.equipment_name_lookup(
        read_table(spark, data_dir, "mmat_mncw"), read_table(spark, data_dir, "mmat_mneq")
    )


def checkpoint_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unambiguous checkpoint name of each work order's checkpoint."""
    return details.checkpoint_name_lookup(
        read_table(spark, data_dir, "mmat_mncw"), read_table(spark, data_dir, "mmat_mnec")
    )


def work_orders_in_active_shops(spark: SparkSession, data_dir: str, run_day=P.RUN_DAY) -> DataFrame:
    """Work orders whose shop is a section in force on the run day."""
    return details.work_orders_in_active_shops(
        read_table(spark, data_dir, "mmat_mncw"), read_table(spark, data_dir, "mmat_mndp"), run_day
    )


def serial_numbered_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All work orders numbered 1..N by done date, order number, then all columns."""
    wo = read_table(spark, data_dir, "mmat_mncw")
    numbered = serial_number(wo, order_cols=["mncw_done_on", "mncw_work_order_no", *WORK_ORDER_COLUMNS])
    return numbered.select("SNO", "mncw_comp_code", "mncw_work_order_no", "mncw_done_on", "mncw_status")


def technique_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method codes with technique letter, label and number of work orders."""
    return details.technique_labels(read_table(spark, data_dir, "mmat_mncw"))


def readings_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-NULL reading with its severity band."""
    return details.readings_unpivot(read_table(spark, data_dir, "mmat_mncw")).drop(
        "mncw_mnef_mncm_code"
    )
