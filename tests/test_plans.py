"""Physical plans: filters reach the scan, no Python evaluation outside the
numbering pass, no Cartesian products, no single-partition fact windows."""

from __future__ import annotations

import pytest

from condmon.jobs import analytics, reports
from condmon.plans.reports import form_report_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PURE = {
    "recheck_daily_report": reports.recheck_daily_report,
    "work_orders_in_active_shops": reports.work_orders_in_active_shops,
    "equipment_name_lookup": reports.equipment_name_lookup,
    "readings_unpivot": reports.readings_unpivot,
    "recheck_outcome_by_shop_month": analytics.recheck_outcome_by_shop_month,
    "repair_effect_by_checkpoint": analytics.repair_effect_by_checkpoint,
    "top_equipment_by_not_ok": analytics.top_equipment_by_not_ok,
    "equipment_latest_health": analytics.equipment_latest_health,
    "monthly_alarm_snapshot": analytics.monthly_alarm_snapshot,
    "repeat_not_ok_rechecks": analytics.repeat_not_ok_rechecks,
    "failure_episodes": analytics.failure_episodes,
    "orphan_work_orders": analytics.orphan_work_orders,
    "work_orders_with_department_at_done": analytics.work_orders_with_department_at_done,
    "department_recheck_kpis": analytics.department_recheck_kpis,
}


@pytest.mark.parametrize("name", sorted(PURE))
def test_plan_shape(spark, sf0001, name):
    plan = _plan(PURE[name](spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert bad not in plan, bad
    assert "SinglePartition" not in plan


def test_daily_report_pushes_filters_and_prunes_columns(spark, sf0001):
    plan = _plan(reports.recheck_daily_report(spark, sf0001))
    assert "PushedFilters: [In(mncw_status, [DAMC,DATC,SNAC,SNC])" in plan
    scan = [line for line in plan.split("\n") if "mmat_mncw.parquet" in line][0]
    assert "mncw_analysis" not in scan and "mncw_countermeasure1" not in scan


def test_numbering_runs_without_python(spark, sf0001):
    plan = _plan(reports.recheck_ok_report(spark, sf0001))
    assert "Pandas" not in plan and "Arrow" not in plan and "Python" not in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_form_report_pushes_company_and_dates(spark, sf0001):
    work_orders, *dimensions = reports.read_inputs(spark, sf0001)
    rows = form_report_rows(work_orders, *dimensions, reports.form_request(spark))
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        plan = _plan(rows)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for pushed in ("EqualTo(mncw_comp_code,K10)", "GreaterThanOrEqual(mncw_done_on,2023-", "LessThanOrEqual(mncw_done_on,2023-"):
        assert pushed in plan
