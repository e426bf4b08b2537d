"""Due rechecks, workload, lasting repairs, section history, set-aside changes,
and the comparison of reports with each other and over days."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from condmon.jobs import analytics, params, publishing, reports
from condmon.plans import changes, comparison, planning
from condmon.plans.queries_sql import sql_for
from condmon.plans.reports import DAILY_REPORT_COLUMNS, OK_REPORT_COLUMNS, recheck_daily_report
from condmon.sinks import table
from condmon.sources import read_table
from tests.conftest import assert_same_rows

JOBS = [
    analytics.checkpoint_recheck_calendar,
    analytics.recheck_workload_plan,
    analytics.countermeasure_durability,
    analytics.section_history_changes,
    publishing.change_quarantine,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql_for(job.__name__))


def test_every_change_is_accepted_or_set_aside(spark, odd, tmp_path):
    aside = {r.chg_seq for r in publishing.change_quarantine(spark, odd, out_dir=str(tmp_path)).collect()}
    accepted = [r.chg_seq for r in table.read(spark, f"{tmp_path}/accepted_changes").collect()]
    every = {r.chg_seq for r in read_table(spark, odd, "mncw_increment").select("chg_seq").collect()}
    assert len(accepted) == len(set(accepted))
    assert not aside & set(accepted)
    assert aside | set(accepted) == every


def test_repair_fails_only_within_ninety_days(spark):
    day = dt.datetime(2024, 1, 1, 8)
    names = "mncw_comp_code mncw_mneq_code mncw_mnec_chkpoint_code mncw_work_order_no mncw_done_on mncw_countermeasure1 mncw_status"
    limit = dt.timedelta(days=90)
    tick = dt.timedelta(microseconds=1)
    rows = [
        ("K", "at the limit", "C", "1", day, "Oil; OIL .", "SNC"),
        ("K", "at the limit", "C", "2", day + limit, None, "DATC"),
        ("K", "past the limit", "C", "3", day, "oil,new  belt", "SNC"),
        ("K", "past the limit", "C", "4", day + limit + tick, None, "DATC"),
        ("K", "same instant", "C", "5", day, "new belt", "SNC"),
        ("K", "same instant", "C", "6", day, None, "SNAC"),
    ]
    types = ["string"] * 4 + ["timestamp_ntz", "string", "string"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in zip(names.split(), types)))
    got = {tuple(r) for r in planning.countermeasure_durability(df, "2024-07-01 12:00:00").collect()}
    assert got == {("oil", 2, 1, 0.5), ("new belt", 2, 2, 1.0)}


@pytest.mark.parametrize("days_together", [comparison.MOST_DAYS, 3])
def test_history_gives_back_every_days_report(spark, sf0001, monkeypatch, days_together):
    monkeypatch.setattr(comparison, "MOST_DAYS", days_together)
    history = publishing.recheck_report_history(spark, sf0001).collect()
    work_orders, *dimensions = reports.read_inputs(spark, sf0001)
    increment = read_table(spark, sf0001, "mncw_increment")
    for at in params.WEEK_OF_RUNS:
        day = dt.date.fromisoformat(at[:10])
        merged = changes.work_orders_as_of_capture(work_orders, increment, at)
        want = Counter(tuple(r) for r in recheck_daily_report(merged, *dimensions, at).collect())
        assert Counter(tuple(r)[2:] for r in history if r.first_day <= day <= r.last_day) == want
    # Runs of one row never touch.
    runs = defaultdict(list)
    for r in history:
        runs[tuple(r)[2:]].append((r.first_day, r.last_day))
    for own in map(sorted, runs.values()):
        assert all((b[0] - a[1]).days > 1 for a, b in zip(own, own[1:]))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_reconciliation_equals_comparing_collected_reports(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = OK_REPORT_COLUMNS[1:]
    shown = lambda d: d and d.strftime("%d-%b-%Y").upper()
    sides = defaultdict(lambda: (set(), set()))
    for r in reports.recheck_daily_report(spark, data_dir).select(*DAILY_REPORT_COLUMNS).collect():
        if r.REPORT_TYPE == "RECHECK OK DETAIL REPORT":
            row = tuple(shown(r[c]) if c.endswith("CHECKING_DATE") else r[c] for c in columns)
            sides[r.COMPANY_CODE, r.WORK_ORDER_NO][0].add(row)
    companies = {r[0] for r in read_table(spark, data_dir, "mmat_mncw").select("mncw_comp_code").distinct().collect()}
    for company in companies - {None}:
        form = reports.recheck_ok_report(
            spark, data_dir, company=company, from_date="1900-01-01 00:00:00", to_date="2999-12-31 00:00:00"
        )
        for r in form.collect():
            sides[company, r.WORK_ORDER_NO][1].add(tuple(r[c] for c in columns))
    want = set()
    for (company, order), (daily, form) in sides.items():
        if daily != form:
            finding = "only_daily" if not form else "only_form" if not daily else "different"
            differing = tuple(
                sorted(c for i, c in enumerate(columns) if {r[i] for r in daily} != {r[i] for r in form})
            )
            want.add((company, order, finding, len(daily), len(form), differing if finding == "different" else None))
    got = analytics.recheck_report_reconciliation(spark, data_dir).collect()
    assert want
    assert {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in got} == want
    assert len(got) == len(want)
