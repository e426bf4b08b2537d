"""Episodes, repeated failures, monthly snapshots and trends on rows written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from condmon.plans import analytics
from condmon.sources.schemas import SCHEMAS

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1, 8)


def orders(spark, rows: list[dict]):
    schema = SCHEMAS["mmat_mncw"]
    base = {"comp_code": "K", "mneq_code": "E", "mnec_chkpoint_code": "C"}
    full = [{f"mncw_{k}": v for k, v in (base | row).items()} for row in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in full], schema)


def event(number, day, status, **more):
    return {"work_order_no": number, "done_on": START + day * DAY, "status": status, **more}


def test_episodes(spark):
    rows = [
        event("1", 0, "SNC"),
        event("2", 1, "DATC"),
        event("2", 1, "DATC"),  # a repeated row
        event("3", 2, "OPEN"),  # no recheck, ends nothing
        event("4", 3, "SNAC"),
        event("5", 40, "SNC"),  # ends the run, in a later month
        event("6", 41, "SNC"),
        event("7", 50, "SNC"),
        event("8", 50, "DAMC"),  # at one instant the order number decides
        event(None, 51, "SNC"),
        event("9", 1, "DATC", mnec_chkpoint_code="D"),
        event("9", 1, "SNC", mnec_chkpoint_code="D"),  # DATC comes before SNC
        event("10", 1, "DATC", mnec_chkpoint_code=None),
    ]
    found = analytics.failure_episodes(orders(spark, rows)).select(
        "element_code", "episode_start", "first_work_order_no", "episode_end", "not_ok_rechecks", "resolved"
    )
    assert {tuple(r) for r in found.collect()} == {
        ("C", START + DAY, "2", START + 40 * DAY, 2, True),
        ("C", START + 50 * DAY, "8", None, 1, False),
        ("D", START + DAY, "9", START + DAY, 1, True),
    }


def test_repeated_failures(spark):
    rows = [
        event("1", 0, "DATC"),
        event("2", 0, "DAMC"),  # the same instant: not before, but the greater number
        event("3", 90, "SNAC"),  # exactly at the limit
        event("4", 91, "SNC"),
        event("5", 180.5, "DATC"),  # half a day too late
        event("6", 181, "snc"),
        event("7", 182, "DATC", mneq_code="F"),
    ]
    found = analytics.repeat_not_ok_rechecks(orders(spark, rows))
    assert [(r.work_order_no, r.previous_work_order_no, r.days_between) for r in found.collect()] == [("3", "2", 90.0)]


def test_monthly_snapshot(spark):
    def closed(number, month, day, health, status="SNC", **more):
        return {"work_order_no": number, "close_date": dt.datetime(2024, month, day), "hth_chk2": health, "status": status, **more}

    rows = [
        closed("1", 3, 31, "ALARM"),
        closed("2", 4, 1, "ALERT"),  # the first instant of April isn't in March
        closed("3", 4, 1, "NORMAL", status="OPEN"),
        closed("4", 5, 9, "ALARM", mnec_chkpoint_code="D"),
        closed("5", 5, 9, "alert", mnec_chkpoint_code="D"),  # the greater number counts
        closed("6", 6, 30, "ALARM", mnec_chkpoint_code="D"),
        closed("7", 7, 1, "NORMAL"),
    ]
    found = analytics.monthly_alarm_snapshot(orders(spark, rows)).orderBy("month").collect()
    assert [(r.month.month, r.checkpoints, r.alarm, r.alert) for r in found] == [
        (3, 1, 1, 0),
        (4, 1, 0, 1),
        (5, 2, 0, 1),
        (6, 2, 1, 1),
    ]


def test_trends(spark):
    def reading(number, years, first, second=None, **more):
        values = {"chk1_freq1": Decimal(first), "chk1_freq2": second and Decimal(second)}
        return event(number, years * 365.25, "OPEN", **values, **more)

    rows = [
        reading("1", 0, "1.00", "-1.00"),
        reading("2", 1, "-1.00", "3.00"),  # a failed sensor doesn't count
        reading("2", 1, "-1.00", "3.00"),
        reading("3", 2, "5.00"),
        reading("4", 3, "-1.00"),  # no reading at all
        reading("5", 0, "1.00", mneq_code="two points"),
        reading("6", 1, "2.00", mneq_code="two points"),
        *[reading(n, 1, "2.00", mneq_code="one date") for n in "789"],
    ]
    found = analytics.reading_trend_by_checkpoint(orders(spark, rows)).collect()
    assert [(r.equipment_code, r.points, r.slope_per_year) for r in found] == [("E", 3, pytest.approx(2.0))]
