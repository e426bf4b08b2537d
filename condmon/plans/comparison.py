"""Comparing the daily report with the form report, and with itself over days."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from condmon.functions.columns import OK_REPORT_TITLE, as_timestamp, report_date
from condmon.operators.latest import latest_per_key
from condmon.operators.sections import in_force_at
from condmon.operators.upsert import all_present
from condmon.plans.changes import WORK_ORDER_KEY
from condmon.plans.reports import DAILY_REPORT_COLUMNS, OK_REPORT_COLUMNS, daily_report_rows, form_report_rows
from condmon.sources.schemas import WORK_ORDER_COLUMNS

#: Days built together: they are bits of a long.
MOST_DAYS = 63


def compare_reports(daily: DataFrame, work_orders, sections, equipment, checkpoints, run_at) -> DataFrame:
    """Work orders whose rows differ between the daily report's OK rows and the
    form report over all companies and done dates, and the columns that differ.

    Both reports are grouped by all columns once; only the rows of orders that
    differ are then taken apart by column.
    """
    columns = OK_REPORT_COLUMNS[1:]
    every = F.lit("ALL")
    requests = (
        work_orders.where(F.col("mncw_comp_code").isNotNull())
        .groupBy(F.col("mncw_comp_code").alias("req_comp_code"))
        .agg(F.min("mncw_done_on").alias("req_from_date"), F.max("mncw_done_on").alias("req_to_date"))
        .select(
            F.col("req_comp_code").alias("req_id"),
            "*",
            *[every.alias(f"req_{c}") for c in ("group", "department", "section", "technique")],
            as_timestamp(run_at).alias("req_run_at"),
        )
    )
    form = form_report_rows(work_orders, sections, equipment, checkpoints, requests)
    ok = daily.where(F.col("REPORT_TYPE") == OK_REPORT_TITLE)
    for name in ("PRE_CHECKING_DATE", "POST_CHECKING_DATE"):
        ok = ok.withColumn(name, report_date(name))
    key = ["company_code", "WORK_ORDER_NO"]
    both = ok.select(F.col("COMPANY_CODE").alias("company_code"), *columns, F.lit(1).alias("_daily"), F.lit(0).alias("_form"))
    both = both.unionByName(
        form.select(F.col("req_id").alias("company_code"), *columns, F.lit(0).alias("_daily"), F.lit(1).alias("_form"))
    )
    rows = both.groupBy("company_code", *columns).agg(F.max("_daily").alias("_daily"), F.max("_form").alias("_form"))
    found = (
        rows.groupBy(*key)
        .agg(
            F.sum("_daily").cast("long").alias("daily_rows"),
            F.sum("_form").cast("long").alias("form_rows"),
            F.max((F.col("_daily") != F.col("_form")).cast("int")).alias("_differs"),
        )
        .where(F.col("_differs") == 1)
        .withColumn(
            "finding",
            F.when(F.col("form_rows") == 0, "only_daily").when(F.col("daily_rows") == 0, "only_form").otherwise("different"),
        )
    )
    different = found.where(F.col("finding") == "different").select(*key)
    cells = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns if c not in key]
    )
    by_column = (
        rows.alias("r")
        .join(different.alias("d"), F.expr("r.company_code = d.company_code AND r.WORK_ORDER_NO <=> d.WORK_ORDER_NO"), "left_semi")
        .select(*key, "_daily", "_form", F.explode(cells).alias("_cell"))
        .groupBy(*key, "_cell")
        .agg(F.max("_daily").alias("_daily"), F.max("_form").alias("_form"))
        .where(F.col("_daily") != F.col("_form"))
        .groupBy(*key)
        .agg(F.sort_array(F.collect_set("_cell.column")).alias("_columns"))
        .select(F.col("company_code").alias("_company"), F.col("WORK_ORDER_NO").alias("_order"), "_columns")
    )
    match = (F.col("company_code") == F.col("_company")) & F.col("WORK_ORDER_NO").eqNullSafe(F.col("_order"))
    named = F.when(F.col("finding") == "different", F.coalesce("_columns", F.array().cast("array<string>")))
    return found.join(by_column, match, "left").select(
        "company_code",
        F.col("WORK_ORDER_NO").alias("work_order_no"),
        "finding",
        "daily_rows",
        "form_rows",
        named.alias("differing_columns"),
    )


def _day_bits(n: int, holds) -> Column:
    """A long whose bit ``i`` is set if ``holds(i)``."""
    bits = [F.when(holds(i), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i in range(n)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def report_history(work_orders, increment, sections, equipment, checkpoints, run_times: Sequence[str]) -> DataFrame:
    """Each row of the daily reports of consecutive days, with the runs of days
    on which the report held it.

    ``run_times`` are the instants of the daily runs, one a day. Every run sees
    the work orders as changed by then. Instead of one report per day, each
    version of a work order and each section carries the days on which it was
    in force, so that the reports of up to ``MOST_DAYS`` days are built together.
    Longer periods are built in parts, whose runs are then joined where they touch.
    """
    if not run_times:
        raise ValueError("a history needs at least one run")
    tables = (work_orders, increment, sections, equipment, checkpoints)
    parts = [_runs_of_days(*tables, run_times[i : i + MOST_DAYS]) for i in range(0, len(run_times), MOST_DAYS)]
    if len(parts) == 1:
        return parts[0]
    row = Window.partitionBy(*DAILY_REPORT_COLUMNS).orderBy("first_day")
    begins = F.coalesce(F.date_add(F.lag("last_day").over(row), 1) != F.col("first_day"), F.lit(True))
    return (
        reduce(DataFrame.unionAll, parts)
        .withColumn("_begins", begins.cast("int"))
        .withColumn("_run", F.sum("_begins").over(row))
        .groupBy(*DAILY_REPORT_COLUMNS, "_run")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .select("first_day", "last_day", *DAILY_REPORT_COLUMNS)
    )


def _runs_of_days(work_orders, increment, sections, equipment, checkpoints, run_times: Sequence[str]) -> DataFrame:
    """The history of at most ``MOST_DAYS`` days."""
    n = len(run_times)
    times = [as_timestamp(t) for t in run_times]
    seen = F.coalesce(*[F.when(F.col("chg_at") <= t, F.lit(i)) for i, t in enumerate(times)])
    # Of the changes first seen on one day only the newest can ever count, so a
    # key keeps at most one row per day.
    newest = latest_per_key(
        increment.withColumn("_seen", seen).where(F.col("_seen").isNotNull()), [*WORK_ORDER_KEY, "_seen"], ["chg_seq"]
    )
    newer = Window.partitionBy(*WORK_ORDER_KEY).orderBy(F.desc("chg_seq")).rowsBetween(Window.unboundedPreceding, -1)
    until = F.coalesce(F.min("_seen").over(newer), F.lit(n))
    changed = newest.withColumn("_until", until).where(F.col("_seen") < F.col("_until"))
    versions = changed.select(
        *WORK_ORDER_COLUMNS,
        _day_bits(n, lambda i: (F.col("_seen") <= i) & (F.col("_until") > i)).alias("_order_days"),
    )
    first = (
        newest.where(all_present(WORK_ORDER_KEY))
        .groupBy(*[F.col(k).alias(f"_{k}") for k in WORK_ORDER_KEY])
        .agg(F.min("_seen").alias("_changed"))
    )
    match = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_{k}") for k in WORK_ORDER_KEY])
    stored = work_orders.join(first, match, "left").select(
        *WORK_ORDER_COLUMNS,
        _day_bits(n, lambda i: F.coalesce(F.col("_changed") > i, F.lit(True))).alias("_order_days"),
    )
    in_force = _day_bits(n, lambda i: in_force_at(F.col("mndp_start_date"), F.col("mndp_close_date"), times[i]))
    dated = sections.withColumn("_section_days", in_force).where(F.col("_section_days") != 0)
    days = F.col("_order_days").bitwiseAND(F.col("_section_days"))
    rows = daily_report_rows(
        stored.unionByName(versions).where(F.col("_order_days") != 0), dated, equipment, checkpoints, days=days
    )
    held = rows.where(F.col("days") != 0).groupBy(*DAILY_REPORT_COLUMNS).agg(F.bit_or("days").alias("_days"))
    has = lambda i: F.getbit(F.col("_days"), F.lit(i)) == 1
    day = lambda i: times[i].cast("date")
    firsts = [F.when(has(i) & (~has(i - 1) if i else F.lit(True)), day(i)) for i in range(n)]
    lasts = [F.when(has(i) & (~has(i + 1) if i < n - 1 else F.lit(True)), day(i)) for i in range(n)]
    runs = F.arrays_zip(
        F.array_compact(F.array(*firsts)).alias("first_day"), F.array_compact(F.array(*lasts)).alias("last_day")
    )
    return held.select(F.explode(runs).alias("_run"), *DAILY_REPORT_COLUMNS).select(
        F.col("_run")["first_day"].alias("first_day"), F.col("_run")["last_day"].alias("last_day"), *DAILY_REPORT_COLUMNS
    )
