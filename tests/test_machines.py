"""Corrected equipment codes, records of machines, and crew schedules."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from condmon.jobs import analytics
from condmon.jobs import machines as jobs
from condmon.plans import machines, planning
from condmon.plans.queries_sql import sql_for
from condmon.sinks import table
from tests.conftest import assert_same_rows, duck

FIRST = dt.date(2024, 7, 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corrections_match_reference_sql(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    found = jobs.equipment_code_corrections(spark, data_dir, str(tmp_path))
    assert_same_rows(found, data_dir, sql_for("equipment_code_corrections"))
    suggested = {(r.company_code, r.equipment_code): r.suggested_code for r in found.collect() if r.suggested_code}
    orders = [tuple(r) for r in spark.read.parquet(f"{data_dir}/mmat_mncw.parquet").collect()]
    written = Counter(map(tuple, table.read(spark, f"{tmp_path}/work_orders").collect()))
    assert suggested
    assert written == Counter((*r[:2], suggested.get((r[0], r[2]), r[2]), *r[3:], r[2]) for r in orders)


def test_nearest_codes(spark):
    equipment = spark.createDataFrame(
        [("K", c, None) for c in ("AB-1", "AB-2", "ab-2 ", "XYZ", "É9", "", None)] + [("L", "QQQ", None)],
        "mneq_comp_code string, mneq_code string, mneq_desc string",
    )
    codes = ["AB-1", "ab-1", "AB-", "B-1", "AB-12", " AB-2", "XZY", "XYZZ", "E9", "É", "QQQ", "Q", None]
    orders = spark.createDataFrame(
        [("K", c, n) for c in codes for n in ("1", "1", "2", None)],
        "mncw_comp_code string, mncw_mneq_code string, mncw_work_order_no string",
    )
    found = {r.equipment_code: r for r in machines.code_corrections(orders, equipment).collect()}
    assert {c: (r.distance, r.candidates, r.suggested_code) for c, r in found.items()} == {
        "ab-1": (0, ["AB-1"], "AB-1"),
        "AB-": (1, ["AB-1", "AB-2", "ab-2 "], None),
        "B-1": (1, ["AB-1"], "AB-1"),
        "AB-12": (1, ["AB-1", "AB-2", "ab-2 "], None),
        " AB-2": (0, ["AB-2", "ab-2 "], None),
        "XZY": (None, [], None),  # two characters differ
        "XYZZ": (1, ["XYZ"], "XYZ"),
        "E9": (1, ["É9"], "É9"),
        "É": (1, ["", "É9"], None),
        "QQQ": (None, [], None),  # a machine of another company
        "Q": (1, [""], ""),
    }
    assert {r.orders for r in found.values()} == {2}


def test_shortened_codes_are_not_sent_whole(spark):
    equipment = spark.createDataFrame([("K", "AB-1", None)], "mneq_comp_code string, mneq_code string, mneq_desc string")
    orders = spark.createDataFrame([("K", "AB-2", "1")], "mncw_comp_code string, mncw_mneq_code string, mncw_work_order_no string")
    found = machines.code_corrections(orders, equipment)
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [" in line and "_part" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]
    assert found.first().suggested_code == "AB-1"


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_dossier(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    found = jobs.equipment_dossier(spark, data_dir, out_dir=str(tmp_path)).collect()
    query = duck(data_dir).execute
    clean = lambda names: sorted({n.replace("\t", " ").replace("\n", " ") for n in names if n is not None})
    names, elements, plans, closed = (defaultdict(list) for _ in range(4))
    for company, code, name in query("SELECT * FROM mmat_mneq").fetchall():
        names[company, code].append(name)
    for *key, name in query("SELECT * FROM mmat_mnec").fetchall():
        elements[tuple(key)].append(name)
    for r in analytics.checkpoint_recheck_calendar(spark, data_dir).collect():
        plans[r.company_code, r.equipment_code, r.element_code].append((r.technique, r.interval_days, r.due_date))
    sql = """SELECT mncw_comp_code, mncw_mneq_code, mncw_mnec_chkpoint_code, mncw_close_date, mncw_hth_chk2 FROM mmat_mncw
             WHERE mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC') AND mncw_close_date <= TIMESTAMP '2024-07-01 12:00:00'"""
    for *key, close, verdict in query(sql).fetchall():
        closed[tuple(key)].append((close, verdict))
    listed = defaultdict(list)
    for key in sorted(k for k in elements if None not in k):
        last = max((c for c, _ in closed[key]), default=None)
        verdicts = sorted({v for c, v in closed[key] if c == last and v is not None})
        listed[key[:2]].append((key[2], clean(elements[key]), sorted(plans[key]), last, verdicts))
    want = {k: (clean(n), listed[k]) for k, n in names.items() if None not in k}
    got = {
        (r.company_code, r.equipment_code): (
            r.equipment_names,
            [(c.element_code, c.element_names, [tuple(p) for p in c.plan], c.last_recheck, c.last_verdicts) for c in r.checkpoints],
        )
        for r in found
    }
    assert len(found) == len(want) and got == want
    lines = [x for p in Path(tmp_path, "machines").glob("*.json") for x in p.read_text().splitlines()]
    assert {(r["company_code"], r["equipment_code"]) for r in map(json.loads, lines)} == want.keys()


def in_turn(visits, capacity):
    """Give each (shop, due date, ...) visit in turn the first day with room."""
    taken, planned = Counter(), {}
    for shop, due, *rest in sorted(visits, key=lambda v: (v[0], max(v[1], FIRST), *v[1:])):
        day = max(due, FIRST)
        while taken[shop, day] == capacity.get(shop, 1):
            day += dt.timedelta(days=1)
        taken[shop, day] += 1
        planned[shop, *rest] = day
    return planned


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_schedule_gives_each_visit_its_turn(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT mncw_comp_code, mncw_mneq_code[1:3], CAST(ceil(count(*) / 366) AS BIGINT) FROM (
                 SELECT DISTINCT mncw_comp_code, mncw_mneq_code[1:3] AS mncw_mneq_code, mncw_work_order_no, mncw_close_date FROM mmat_mncw
                 WHERE mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC')
                   AND mncw_close_date >= DATE '2023-07-01' AND mncw_close_date < DATE '2024-07-01')
             GROUP BY ALL"""
    capacity = {(c, s): n for c, s, n in duck(data_dir).execute(sql).fetchall()}
    calendar = analytics.checkpoint_recheck_calendar(spark, data_dir).collect()
    visits = [((r.company_code, r.equipment_code[:3]), r.due_date, r.equipment_code, r.element_code, r.technique) for r in calendar]
    found = analytics.recheck_crew_schedule(spark, data_dir).collect()
    got = {((r.company_code, r.shop), r.equipment_code, r.element_code, r.technique): r.planned_date for r in found}
    assert len(found) == len(visits) and got == in_turn(visits, capacity)
    assert all(r.days_late == (r.planned_date - r.due_date).days for r in found)
    assert all(r.capacity == capacity.get((r.company_code, r.shop), 1) for r in found)


def test_larger_crews_fill_days_in_turn(spark):
    due = [-9, -9, 0, 0, 1, 1, 1, 5, 5, 6, 20]
    visits = [("K", f"ABC{i:02d}", "C", "V", 30, FIRST + dt.timedelta(days=d)) for i, d in enumerate(due)]
    names = "company_code string, equipment_code string, element_code string, technique string, interval_days long, due_date date"
    # 367 rechecks in the past year make a crew of two; the others were closed outside of it.
    closed = [(dt.datetime(2023, 7, 1), 367), (dt.datetime(2024, 7, 1), 500), (dt.datetime(2023, 6, 30, 23), 500)]
    orders = spark.createDataFrame(
        [("K", "ABC00", "SNC", f"{n}", when) for when, count in closed for n in [*range(count), 0]],
        "mncw_comp_code string, mncw_mneq_code string, mncw_status string, mncw_work_order_no string, mncw_close_date timestamp_ntz",
    )
    found = planning.crew_schedule(spark.createDataFrame(visits, names), orders, "2024-07-01 12:00:00").collect()
    days = [(r.planned_date - FIRST).days for r in sorted(found, key=lambda r: r.equipment_code)]
    assert days == [0, 0, 1, 1, 2, 2, 3, 5, 5, 6, 20] and {r.capacity for r in found} == {2}
