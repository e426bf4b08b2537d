"""Row-level cases of the daily report and the OK form report, built by hand.

All rows are made up for the test. Company C0 unless stated; dates without a
time are midnight; the run instant is 2000-06-15 12:00:00.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from condmon.functions import columns as C
from condmon.plans import reports
from condmon.sources import CHECKPOINTS, EQUIPMENT, SECTIONS, WORK_ORDERS

AS_OF = "2000-06-15 12:00:00"
D = dt.datetime

SECTION_ROWS = [
    ("C0", "S00", "D0", D(1990, 1, 1), None),
    ("C0", "S00", "D0", D(1990, 1, 1), None),
    ("C0", "S02", "D0", D(2000, 6, 15, 8), None),
    ("C0", "S04", "D0", D(1990, 1, 1), D(1999, 12, 31)),
    ("C0", "S05", "D0", D(1990, 1, 1), D(2000, 6, 15)),
    ("C0", "S08", "D0", D(1990, 1, 1), None),
    ("C0", "S08", "DX", D(1990, 1, 1), None),
    ("C0", "S10", None, D(1990, 1, 1), None),
]
EQUIPMENT_ROWS = [
    ("C0", "S00-1", "Pump\nA"),
    ("C0", "S00-2", "Fan"),
    ("C0", "S00-2", "Spare"),
    ("C0", "S00-3", "x" * 101),
]
CHECKPOINT_ROWS = [("C0", "S00-1", "CP1", "Drive\tend")]

# case: (changes to the default work order (one dict per input row), daily rows, form rows)
CASES = {
    "C01": ([{}], 1, 1),
    "C02": ([{"mncw_status": "DATC"}], 1, 0),
    "C03": ([{"mncw_status": "OPEN"}], 0, 0),
    "C04": ([{"mncw_status": None}], 0, 0),
    "C05": ([{}, {}], 1, 2),
    "C06": ([{"mncw_status": "DATC"}, {"mncw_status": "DAMC"}], 1, 0),
    "C07": ([{"mncw_mneq_code": "S02-1"}], 1, 0),
    "C08": ([{"mncw_mneq_code": "S04-1"}], 0, 0),
    "C09": ([{"mncw_mneq_code": "S05-1"}], 0, 1),
    "C10": ([{"mncw_mneq_code": "S08-1"}], 2, 1),
    "C11": ([{"mncw_mneq_code": "S10-1"}], 1, 0),
    "C12": ([{"mncw_mneq_code": "S00-2"}], 2, 1),
    "C13": ([{"mncw_mneq_code": "S00-3"}], 1, 1),
    "C14": ([{"mncw_mneq_code": "S00-9"}], 1, 1),
    "C15": ([{"mncw_mneq_code": "S99-1"}], 0, 0),
    "C16": ([{"mncw_group": None}], 1, 0),
    "C17": ([{"mncw_mnef_mncm_code": "CBM"}], 1, 0),
    "C18": ([{"mncw_done_on": D(2000, 6, 10)}], 1, 1),
    "C19": ([{"mncw_done_on": D(2000, 6, 10, 6)}], 1, 0),
    "C20": ([{"mncw_comp_code": "C1"}], 0, 0),
}


def _work_orders(spark):
    base = {f.name: None for f in WORK_ORDERS.fields}
    base.update(
        mncw_comp_code="C0", mncw_mneq_code="S00-1", mncw_mnec_chkpoint_code="CP1",
        mncw_status="SNC", mncw_group="MECH1", mncw_mnef_mncm_code="CBM-V",
        mncw_done_on=D(2000, 6, 5), mncw_chk1_freq1=Decimal("4.50"),
    )
    rows = []
    for case, (changes, _, _) in CASES.items():
        for change in changes:
            r = dict(base, mncw_work_order_no=case)
            r.update(change)
            rows.append(r)
    return spark.createDataFrame(rows, WORK_ORDERS)


@pytest.fixture(scope="module")
def tables(spark):
    return (
        _work_orders(spark),
        spark.createDataFrame(SECTION_ROWS, SECTIONS),
        spark.createDataFrame(EQUIPMENT_ROWS, EQUIPMENT),
        spark.createDataFrame(CHECKPOINT_ROWS, CHECKPOINTS),
    )


def _counts(df):
    return {r["WORK_ORDER_NO"]: r["count"] for r in df.groupBy("WORK_ORDER_NO").count().collect()}


def test_daily_report_cases(tables):
    got = _counts(reports.recheck_daily_report(*tables, as_of=AS_OF))
    want = {case: daily for case, (_, daily, _) in CASES.items() if daily}
    assert got == want


def test_form_report_cases(spark, tables):
    req = reports.report_request(spark, "C0", "2000-06-01", "2000-06-10", run_at=AS_OF)
    rep = reports.recheck_ok_report(*tables, req)
    got = _counts(rep)
    want = {case: form for case, (_, _, form) in CASES.items() if form}
    assert got == want
    assert sorted(r.SNO for r in rep.collect()) == list(range(1, sum(want.values()) + 1))
    names = {r.WORK_ORDER_NO: (r.EQUIPMENT_NAME, r.ELEMENT_NAME) for r in rep.collect()}
    assert names["C01"] == ("Pump A", "Drive end")
    assert names["C12"][0] is None and names["C13"][0] is None and names["C14"][0] is None


def test_daily_report_names(tables):
    rows = reports.recheck_daily_report(*tables, as_of=AS_OF).where("WORK_ORDER_NO = 'C12'").collect()
    assert sorted(r.EQUIPMENT_NAME for r in rows) == ["Fan", "Spare"]
    c01 = reports.recheck_daily_report(*tables, as_of=AS_OF).where("WORK_ORDER_NO = 'C01'").first()
    assert (c01.EQUIPMENT_NAME, c01.ELEMENT_NAME, c01.REPORT_TYPE) == ("Pump A", "Drive end", "RECHECK OK DETAIL REPORT")


def test_scalar_cases(spark):
    df = spark.createDataFrame(
        [("a\n\tb\r", "CBM-V", "V", -1.0, "A\\B"), (None, "CBM", "ALL", 4.40, "MECH%"),
         ("x", None, "X", 4.45, "mech1"), ("y", "cbm-v", None, 4.50, None),
         ("z", "CBM-VIB", "O", 11.20, "EL_C"), ("w", "CBM-T", "T", 11.21, "ELEC")],
        "t string, m string, code string, r double, g string",
    ).withColumn("r", F.col("r").cast("decimal(10,2)"))
    out = df.select(
        C.scrub_breaks("t").alias("scrub"),
        C.technique_letter("m").alias("letter"),
        C.technique_code("m").alias("code5"),
        C.technique_label("code").alias("label"),
        C.vibration_band("r").alias("band"),
        C.sql_like("g", "A\\B").alias("like_backslash"),
        C.sql_like_or_all("g", "ALL").alias("like_all"),
        C.sql_like("g", "MECH%").alias("like_mech"),
        C.sql_like("g", "EL_C").alias("like_underscore"),
    ).collect()
    assert [r.scrub for r in out] == ["a  b\r", None, "x", "y", "z", "w"]
    assert [r.letter for r in out] == ["V", None, None, "v", "V", "T"]
    assert [r.code5 for r in out] == ["V", "", None, "v", "V", "T"]
    assert [r.label for r in out] == ["VIBRATION ANALYSIS", "ALL", " ", " ", "OIL ANALYSIS", "THERMOGRAPHY"]
    assert [r.band for r in out] == [None, "Normal", "Normal", "Alert", "Alert", "Alarm"]
    assert [r.like_backslash for r in out] == [True, False, False, None, False, False]
    assert [r.like_all for r in out] == [True, True, True, False, True, True]
    assert [r.like_mech for r in out] == [False, True, False, None, False, False]
    assert [r.like_underscore for r in out] == [False, False, False, None, True, True]


def test_report_dates_and_export_fields(spark):
    df = spark.createDataFrame([(D(2023, 7, 4, 13, 5), "a\tb", Decimal("4.50"))], "ts timestamp_ntz, s string, d decimal(10,2)")
    row = df.select(
        C.report_date("ts").alias("date"),
        C.export_field(F.col("s")).alias("field"),
        C.export_field(F.col("d")).alias("dec"),
        C.export_field(F.lit(None).cast("string")).alias("null"),
    ).first()
    assert (row.date, row.field, row.dec, row.null) == ("04-JUL-2023", "a b", "4.50", "")


def test_missing_column_is_named(spark, tmp_path):
    from condmon.sources import SchemaMismatchError, read_table

    path = tmp_path / "mmat_mndp.parquet"
    spark.createDataFrame(SECTION_ROWS, SECTIONS).drop("mndp_dept_code").write.parquet(str(path))
    with pytest.raises(SchemaMismatchError, match="mndp_dept_code"):
        read_table(spark, str(tmp_path), "mmat_mndp")
    path2 = tmp_path / "mmat_mneq.parquet"
    spark.createDataFrame(EQUIPMENT_ROWS, EQUIPMENT).withColumn("mneq_code", F.lit(1)).write.parquet(str(path2))
    with pytest.raises(SchemaMismatchError, match="mneq_code"):
        read_table(spark, str(tmp_path), "mmat_mneq")


def test_time_arithmetic_ignores_session_zone(spark):
    rows = [(D(2019, 3, 10, 1, 30), D(2019, 3, 10, 2, 30)), (D(2019, 3, 9, 12), D(2019, 3, 10, 12, 0, 0, 500000))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [
            (r.s, r.d)
            for r in df.select(
                C.seconds_between("a", "b").alias("s"), C.report_date("b").alias("d")
            ).collect()
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(3600.0, "10-MAR-2019"), (86400.5, "10-MAR-2019")]
