"""Jobs that publish tables and files and return what a reader then sees.

Each job writes under a fresh folder (by default inside the session's shared
checkpoint folder) and returns the published result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from condmon.jobs import params as P
from condmon.jobs.reports import read_inputs, form_request
from condmon.operators.latest import latest_per_key
from condmon.plans import changes, comparison, export, incremental, reports, stored_orders
from condmon.sinks import table, text
from condmon.sinks.refresh import OutputSpec, refresh_output
from condmon.sinks.refresh import refresh_outputs as refresh_all
from condmon.sources import WORK_ORDER_COLUMNS, read_table, read_tables
from condmon.workspace import new_work_dir

YEAR_MONTH = ["YEAR", "MONTH"]


def _folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or new_work_dir(spark, name)


def _partitioned_report(spark, data_dir, as_of=P.AS_OF) -> DataFrame:
    return reports.with_year_month(reports.recheck_daily_report(*read_inputs(spark, data_dir), as_of=as_of))


def recheck_daily_report_published(
    spark: SparkSession, data_dir: str, as_of=P.AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Publish the daily report as a replaced table and read it back."""
    path = f"{_folder(spark, 'daily', out_dir)}/recheck_daily_report"
    table.replace(reports.recheck_daily_report(*read_inputs(spark, data_dir), as_of=as_of), path)
    return table.read(spark, path)


def recheck_report_partitioned(
    spark: SparkSession, data_dir: str, as_of=P.AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Publish the daily report partitioned by YEAR and MONTH; read it back."""
    path = f"{_folder(spark, 'partitioned', out_dir)}/recheck_report"
    table.replace(_partitioned_report(spark, data_dir, as_of), path, YEAR_MONTH)
    return table.read(spark, path)


def table_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the partitioned report twice; list the current version's files."""
    path = f"{_folder(spark, 'manifest', out_dir)}/recheck_report"
    report = _partitioned_report(spark, data_dir)
    table.replace(report, path, YEAR_MONTH)
    table.replace(report, path, YEAR_MONTH)
    return table.manifest(spark, path)


def sink_replace(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace a stored equipment table by a cleaned version computed from itself."""
    path = f"{_folder(spark, 'replace', out_dir)}/equipment"
    table.replace(read_table(spark, data_dir, "mmat_mneq"), path)
    stored = table.read(spark, path)
    cleaned = stored.where(F.col("mneq_desc").isNotNull()).withColumn(
        "mneq_desc", F.translate("mneq_desc", "\n\t", "  ")
    )
    table.replace(cleaned, path)
    return table.read(spark, path)


def sink_append_partitioned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seed a partitioned report with the years before 2024, then append 2023 and 2024."""
    path = f"{_folder(spark, 'append', out_dir)}/recheck_report"
    report = _partitioned_report(spark, data_dir)
    table.replace(report.where(F.col("YEAR").isNull() | (F.col("YEAR") < "2024")), path, YEAR_MONTH)
    table.append(report.where(F.col("YEAR").isin("2023", "2024")), path, YEAR_MONTH)
    return table.read(spark, path)


def refresh_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the daily report twice with an append specification: the first
    run finds no table and replaces, the second appends."""
    path = f"{_folder(spark, 'refresh', out_dir)}/recheck_daily_report"
    spec = OutputSpec(refresh_type="merge", merge_type="add_rows")
    report = reports.recheck_daily_report(*read_inputs(spark, data_dir), as_of=P.AS_OF)
    refresh_output(False, spec, report, path)
    refresh_output(False, spec, report, path)
    return table.read(spark, path)


def latest_change_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest captured change per work order key."""
    return changes.latest_change_per_order(read_table(spark, data_dir, "mncw_increment"))


def _seed_work_orders(spark, data_dir, folder) -> str:
    path = f"{folder}/work_orders"
    stored_orders.store_work_orders(read_table(spark, data_dir, "mmat_mncw"), path)
    return path


def work_order_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the work orders, merge the captured changes by key, read back."""
    folder = _folder(spark, "upsert", out_dir)
    path = _seed_work_orders(spark, data_dir, folder)
    increment = read_table(spark, data_dir, "mncw_increment")
    stored_orders.merge_changes(increment, path)
    return stored_orders.stored_work_orders(spark, path)


def work_orders_as_of_capture(spark: SparkSession, data_dir: str, at=P.CAPTURE_AT) -> DataFrame:
    """Work orders as they stood at capture time ``at``."""
    return changes.work_orders_as_of_capture(
        read_table(spark, data_dir, "mmat_mncw"), read_table(spark, data_dir, "mncw_increment"), at
    )


def _run_incremental(spark, data_dir, folder, before_commit=None):
    t = read_tables(spark, data_dir, ["mmat_mndp", "mmat_mneq", "mmat_mnec", "mncw_increment"])
    return incremental.run_incremental(
        t["mncw_increment"], t["mmat_mndp"], t["mmat_mneq"], t["mmat_mnec"],
        f"{folder}/work_orders", f"{folder}/recheck_daily_report", P.AS_OF,
        before_commit=before_commit,
    )


def recheck_report_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the changes into stored work orders, then republish the report."""
    folder = _folder(spark, "incremental", out_dir)
    _seed_work_orders(spark, data_dir, folder)
    _run_incremental(spark, data_dir, folder)
    return table.read(spark, f"{folder}/recheck_daily_report")


class RunStopped(RuntimeError):
    """Raised to stop a run after its files were written."""


def recheck_report_restart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the report, stop an incremental run after it has written its
    files, check that readers still see the first publication, rerun, and
    return the final report."""
    folder = _folder(spark, "restart", out_dir)
    report_path = f"{folder}/recheck_daily_report"
    _seed_work_orders(spark, data_dir, folder)
    first = table.replace(reports.recheck_daily_report(*read_inputs(spark, data_dir), as_of=P.AS_OF), report_path)

    def stop():
        raise RunStopped("stopped after writing")

    try:
        _run_incremental(spark, data_dir, folder, before_commit=stop)
    except RunStopped:
        pass
    live = table.latest_version(spark, report_path)
    if live != first:
        raise RuntimeError("a stopped run changed the published report")
    _run_incremental(spark, data_dir, folder)
    return table.read(spark, report_path)


def _increment_report(spark, data_dir, as_of=P.AS_OF) -> DataFrame:
    t = read_tables(spark, data_dir, ["mmat_mndp", "mmat_mneq", "mmat_mnec", "mncw_increment"])
    batch_orders = t["mncw_increment"].select(*WORK_ORDER_COLUMNS)
    return reports.recheck_daily_report(batch_orders, t["mmat_mndp"], t["mmat_mneq"], t["mmat_mnec"], as_of)


def recheck_report_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the report, then append the report rows of all captured changes."""
    path = f"{_folder(spark, 'report-append', out_dir)}/recheck_daily_report"
    table.replace(reports.recheck_daily_report(*read_inputs(spark, data_dir), as_of=P.AS_OF), path)
    table.append(_increment_report(spark, data_dir), path)
    return table.read(spark, path)


def recheck_report_reprocess(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the report, then replace it by a merge rule's combination of
    the stored rows and the captured changes' report rows."""
    path = f"{_folder(spark, 'reprocess', out_dir)}/recheck_daily_report"
    table.replace(reports.recheck_daily_report(*read_inputs(spark, data_dir), as_of=P.AS_OF), path)
    table.reprocess(
        _increment_report(spark, data_dir), path, changes.replace_orders_rule, changes.REPORT_KEY
    )
    return table.read(spark, path)


def recheck_report_for_done_day(
    spark: SparkSession, data_dir: str, day=P.DONE_DAY, out_dir: str | None = None
) -> DataFrame:
    """Publish the report by month, then republish only the rows of work done on
    ``day``; files of other months are not opened."""
    path = f"{_folder(spark, 'done-day', out_dir)}/recheck_daily_report"
    report = _partitioned_report(spark, data_dir)
    table.replace(report, path, YEAR_MONTH)
    start = F.lit(str(day)).cast("date").cast("timestamp_ntz")
    year, month, _ = str(day).split("-")
    in_month = (F.col("YEAR") == year) & (F.col("MONTH") == month)
    on_day = in_month & (F.col("DONE_DATE") >= start) & (F.col("DONE_DATE") < start + F.expr("INTERVAL 1 DAY"))
    table.replace_where(report.where(on_day), path, on_day)
    return table.read(spark, path).where(on_day).drop(*YEAR_MONTH)


def recheck_report_upsert_partitioned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the report rows of changed work orders into the partitioned report."""
    path = f"{_folder(spark, 'upsert-partitioned', out_dir)}/recheck_report"
    table.replace(_partitioned_report(spark, data_dir), path, YEAR_MONTH)
    t = read_tables(spark, data_dir, ["mmat_mndp", "mmat_mneq", "mmat_mnec", "mncw_increment"])
    latest = changes.upsert_batch(t["mncw_increment"])
    batch = reports.with_year_month(
        reports.recheck_daily_report(latest, t["mmat_mndp"], t["mmat_mneq"], t["mmat_mnec"], P.AS_OF)
    )
    ordered = reports.DAILY_REPORT_COLUMNS + YEAR_MONTH
    one_per_key = latest_per_key(batch, changes.REPORT_KEY, ordered)
    table.upsert(one_per_key, path, changes.REPORT_KEY)
    return table.read(spark, path)


def recheck_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the incremental run adds to and removes from the daily report.

    Report rows carry their order's key, so only changed orders are compared.
    They are found once and stored for both reports.
    """
    wo, sec, eq, cp = read_inputs(spark, data_dir)
    increment = read_table(spark, data_dir, "mncw_increment")
    path = f"{new_work_dir(spark, 'changes')}/changed_orders"
    table.replace(changes.changed_orders(wo, increment), path)
    wo = table.read(spark, path)
    old = reports.recheck_daily_report(wo, sec, eq, cp, P.AS_OF)
    new = reports.recheck_daily_report(changes.merged_work_orders(wo, increment), sec, eq, cp, P.AS_OF)
    return changes.report_changes(old, new)


def recheck_report_history(
    spark: SparkSession, data_dir: str, run_times=P.WEEK_OF_RUNS, out_dir: str | None = None
) -> DataFrame:
    """Publish what the daily report showed on each day of a week of runs, as
    rows with their first and last day. A rerun publishes the same rows."""
    path = f"{_folder(spark, 'history', out_dir)}/recheck_report_history"
    work_orders, *dimensions = read_inputs(spark, data_dir)
    increment = read_table(spark, data_dir, "mncw_increment")
    table.replace(comparison.report_history(work_orders, increment, *dimensions, run_times), path)
    return table.read(spark, path)


def change_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write captured changes that can be merged to one table and all others,
    with the reasons, to another; return those set aside."""
    folder = _folder(spark, "quarantine", out_dir)
    checked = changes.checked_changes(
        read_table(spark, data_dir, "mncw_increment"), read_table(spark, data_dir, "mmat_mncw")
    )
    sound = F.size("reasons") == 0
    table.replace(checked.where(sound).drop("reasons"), f"{folder}/accepted_changes")
    table.replace(checked.where(~sound), f"{folder}/changes_set_aside")
    return table.read(spark, f"{folder}/changes_set_aside").select(
        "chg_seq",
        "chg_at",
        "chg_op",
        F.col("mncw_comp_code").alias("company_code"),
        F.col("mncw_work_order_no").alias("work_order_no"),
        F.col("mncw_status").alias("status"),
        "reasons",
    )


def recheck_ok_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, **request) -> DataFrame:
    """Write the OK form report's tab-separated export file; return its lines."""
    folder = _folder(spark, "export", out_dir)
    req = form_request(spark, **request)
    rep = reports.ok_report_for_requests(*read_inputs(spark, data_dir), req)
    lines = export.export_lines(rep, req).select("line_no", "line").checkpoint()
    text.write_text_file(lines, f"{folder}/recheck_ok_report.xls")
    return lines


def recheck_requests_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one export file per submitted request; return all their lines."""
    folder = _folder(spark, "requests-export", out_dir)
    requests = read_table(spark, data_dir, "recheck_requests")
    rep = reports.ok_report_for_requests(*read_inputs(spark, data_dir), requests)
    lines = export.export_lines(rep, requests).checkpoint()
    names = requests.select(
        F.col("req_id").alias("_file_req"),
        F.concat(
            F.lit("recheck_ok_"), F.coalesce("req_user", F.lit("")), F.lit("_"),
            F.col("req_id").cast("string"), F.lit(".xls"),
        ).alias("_file"),
    )
    named = lines.join(names, lines["req_id"] == names["_file_req"], "inner")
    text.write_text_files(named, folder, "_file")
    return lines


def publish_outputs(
    spark: SparkSession,
    data_dir: str,
    root: str,
    specs,
    history_load: bool = False,
    as_of=P.AS_OF,
) -> dict[str, str]:
    """Read the inputs, build every named output and refresh each one under
    ``root`` according to its specification. Returns the action per output."""
    tables = read_tables(spark, data_dir, ["mmat_mncw", "mmat_mndp", "mmat_mneq", "mmat_mnec"])
    return refresh_all(history_load, specs, reports.named_outputs(tables, as_of), root)
