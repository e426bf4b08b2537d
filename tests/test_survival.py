"""Survival of repairs and confirmed findings, on rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from condmon.jobs import analytics
from condmon.plans import survival
from condmon.plans.queries_sql import sql_for
from tests.conftest import assert_same_rows

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1, 8)


@pytest.mark.parametrize("job", [analytics.repair_survival_by_technique, analytics.vibration_oil_confirmation])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql_for(job.__name__))


def test_repairs_at_risk_until_they_fail(spark):
    rows = [
        ("a", "CBM-V", START, "SNC"),  # fails after 10 days
        ("a", "CBM-V", START, "SNC"),  # the same repair
        ("a", "CBM-V", START, "DATC"),  # not later than the repair
        ("a", "CBM-O", START + 2 * DAY, "DATC"),  # another technique
        ("a", "CBM-V", START + 11 * DAY - dt.timedelta(seconds=1), "SNAC"),
        ("b", "CBM-V", START, "SNC"),  # fails after 60 days, in a later month
        ("b", "CBM-V", START + 60 * DAY, "DAMC"),
        ("c", "CBM-V", START + 50 * DAY, "SNC"),  # holds for 50 days so far
        ("d", "CBM-V", START + 95 * DAY, "SNC"),  # holds for 5 days so far
        ("d", "CBM-V", START + 101 * DAY, "DATC"),  # after the report
        ("e", "CBM", START, "SNC"),
        (None, "CBM-V", START, "SNC"),
    ]
    names = "mncw_mneq_code string, mncw_mnef_mncm_code string, mncw_done_on timestamp_ntz, mncw_status string"
    orders = spark.createDataFrame(rows, names).selectExpr("'K' AS mncw_comp_code", "'C' AS mncw_mnec_chkpoint_code", "*")
    found = survival.repair_survival(orders, str(START + 100 * DAY)).collect()
    assert sorted(map(tuple, found)) == [("V", 10, 3, 1, pytest.approx(2 / 3)), ("V", 60, 1, 1, 0.0)]


def test_nearest_oil_check(spark):
    rows = [
        ("a", "v1", "CBM-V", START, "ALARM"),
        ("a", "o1", "CBM-O", START - 3 * DAY, "NORMAL"),  # as near as o2, but earlier
        ("a", "o2", "CBM-O", START + 3 * DAY, "ALERT"),
        ("b", "v2", "CBM-V", START, "ALERT"),
        ("b", "o4", "CBM-O", START + 30 * DAY, "ALARM"),  # at the limit, in a later month
        ("b", "o3", "CBM-O", START + 30 * DAY, "NORMAL"),  # the same time, smaller number
        ("b", "o5", "CBM-O", START - DAY, "alert"),
        ("c", "v3", "CBM-V", START, "ALERT"),
        ("c", "o6", "CBM-O", START - 30 * DAY - dt.timedelta(microseconds=1), "ALARM"),
        ("d", "v4", "CBM-V", START, "NORMAL"),
        ("e", "v5", "CBM-V", START, "ALARM"),
        ("e", "o7", "CBM-O", START, "ALARM"),
    ]
    names = "mncw_mneq_code string, mncw_work_order_no string, mncw_mnef_mncm_code string, mncw_start_time timestamp_ntz, mncw_hth_chk1 string"
    orders = spark.createDataFrame(rows, names).selectExpr("'K' AS mncw_comp_code", "*")
    found = survival.oil_confirmation(orders).collect()
    assert {(r.work_order_no, r.oil_work_order_no, r.confirmed) for r in found} == {
        ("v1", "o1", False),
        ("v2", "o3", False),
        ("v3", None, None),
        ("v5", "o7", True),
    }
