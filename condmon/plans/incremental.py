"""The daily incremental run: merge captured changes into the stored work
orders, then rebuild and republish the recheck report from the merged state.

Merging goes by the changes' sequence numbers (:mod:`condmon.plans.stored_orders`),
so a rerun, re-sent changes and older changes that arrive late do no harm. The
report is published with a staged replace: until the new version is committed
readers see the previous report, complete.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from condmon.plans.reports import recheck_daily_report
from condmon.plans.stored_orders import merge_changes, stored_work_orders
from condmon.sinks import table
from condmon.sinks.warehouse import truncate_load, warehouse_layout


def run_incremental(
    increment: DataFrame,
    sections: DataFrame,
    equipment: DataFrame,
    checkpoints: DataFrame,
    work_orders_path: str,
    report_path: str,
    as_of,
    before_commit: Callable[[], None] | None = None,
    warehouse: Mapping[str, str] | None = None,
) -> table.Version:
    """Merge the changes, rebuild the report over the merged work orders and
    replace the published report (with a fresh manifest).

    With ``warehouse`` (``url``, ``table`` and further JDBC options) the
    published report is then truncate-loaded into the warehouse table under
    its warehouse column names.
    """
    spark = increment.sparkSession
    merge_changes(increment, work_orders_path)
    merged = stored_work_orders(spark, work_orders_path)
    report = recheck_daily_report(merged, sections, equipment, checkpoints, as_of)
    version = table.replace(report, report_path, before_commit=before_commit)
    if warehouse:
        options = dict(warehouse)
        url, name = options.pop("url"), options.pop("table")
        truncate_load(warehouse_layout(table.read(spark, report_path)), url, name, options)
    return version
