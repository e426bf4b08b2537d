"""The recheck outcome classifier (held-out AUC, determinism) and the
reading anomaly detector (against a brute-force computation)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from condmon.plans import models
from condmon.plans.models import reading_anomalies, recheck_outcome_classifier
from condmon.sources import WORK_ORDERS, read_table


def _auc(labels, scores) -> float:
    s = pd.Series(scores).rank().to_numpy()
    y = np.asarray(labels)
    pos = y == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (s[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_classifier_held_out_auc_and_determinism(spark, sf001):
    wo = read_table(spark, sf001, "mmat_mncw")
    first = recheck_outcome_classifier(wo).toPandas()
    expected = wo.where(
        F.col("mncw_status").isin("SNC", "DATC", "DAMC", "SNAC") & (F.col("mncw_done_on") >= "2024-01-01")
    ).count()
    assert len(first) == expected
    assert first["p_not_ok"].between(0, 1).all()
    assert _auc(first["label"], first["p_not_ok"]) >= 0.80
    second = recheck_outcome_classifier(wo).toPandas()
    key = ["company_code", "work_order_no", "p_not_ok"]
    assert first.sort_values(key)[key].reset_index(drop=True).equals(second.sort_values(key)[key].reset_index(drop=True))


@pytest.fixture
def no_small_tables(spark):
    """Joins are planned as for tables too large to be sent to every task."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def test_rows_do_not_meet_by_category(spark, no_small_tables):
    train = spark.createDataFrame([(1.0, *"abcdef"), (0.0, *"abcdeg")], ["label", *models.CATEGORICAL])
    rates, overall, rows = models.outcome_rates(train)
    rated = models.rate_categories(train, rates, overall)
    assert rows == 2 and "SortMergeJoin" not in rated._jdf.queryExecution().executedPlan().toString()
    shops = sorted(r.shop_rate for r in rated.collect())
    assert shops == pytest.approx([10 / 21, 11 / 21])


def test_training_rows_come_in_parts(spark, monkeypatch):
    monkeypatch.setattr(models, "PART_ROWS", 100)
    train = spark.range(1000).selectExpr("double(id) AS x", "double(id % 2) AS label").coalesce(1)
    parts = models.in_parts(train, ["x"], 1000).rdd.glom().collect()
    assert len(parts) == 10 and max(map(len, parts)) < 200
    assert sorted(r for part in parts for r in part) == sorted(train.collect())


def _rows(points):
    # Made-up work orders for the test: one checkpoint per (company, equipment).
    base = {f.name: None for f in WORK_ORDERS.fields}
    out = []
    for i, (comp, eq, reading) in enumerate(points):
        r = dict(base)
        r.update(
            mncw_comp_code=comp, mncw_mneq_code=eq, mncw_mnec_chkpoint_code="CP01",
            mncw_work_order_no=f"CW{i:09d}", mncw_done_on=dt.datetime(2020, 1, 1) + dt.timedelta(days=i),
            mncw_chk1_freq1=None if reading is None else Decimal(str(reading)),
            mncw_chk1_freq2=Decimal("-1.00"),
        )
        out.append(r)
    return out


def test_readings_do_not_meet_by_technique(spark, no_small_tables):
    found = reading_anomalies(spark.createDataFrame([], WORK_ORDERS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(company_code" in plan
    assert not [line for line in plan.splitlines() if "SortMergeJoin [_technique" in line]


def test_anomalies_against_brute_force(spark):
    rng = np.random.default_rng(3)
    points = [("K10", "PRS-1", round(float(x), 2)) for x in rng.normal(3.0, 0.4, 40)]
    points += [("K10", "PRS-1", 19.5), ("K10", "PRS-1", 0.05), ("K10", "PRS-1", None)]
    points += [("K20", "FRG-2", round(float(x), 2)) for x in rng.normal(8.0, 1.0, 30)] + [("K20", "FRG-2", 30.0)]
    points += [("K30", "TRN-3", 2.0)] * 3 + [("K30", "TRN-3", 9.0)]  # judged by all readings
    points += [("K30", "PMP-4", 2.0)] * 20 + [("K30", "PMP-4", 50.0)] + [("K30", "PMP-5", 3.0)] * 9
    df = spark.createDataFrame(_rows(points), WORK_ORDERS)
    got = {(r.company_code, r.work_order_no) for r in reading_anomalies(df).collect()}

    pdf = pd.DataFrame([(c, e, f"CW{i:09d}", x) for i, (c, e, x) in enumerate(points)], columns=["c", "e", "wo", "x"]).dropna()
    def median(x):
        return np.sort(x)[int(np.ceil(0.5 * len(x))) - 1]

    centre = pdf.groupby(["c", "e"])["x"].transform(lambda x: median(x.to_numpy()))
    pdf["dev"] = (pdf["x"] - centre).abs()
    usual = median(pdf["dev"].to_numpy())
    want = set()
    for (c, _), g in pdf.groupby(["c", "e"]):
        spread = max(median(g["dev"].to_numpy()), usual if len(g) < 5 else 0, 0.05)
        want |= {(c, wo) for wo in g["wo"][0.6745 * g["dev"] / spread > 3.5]}
    assert got == want
    assert ("K10", "CW000000040") in got and ("K20", "CW000000073") in got
    assert {wo for c, wo in got if c == "K30"} == {"CW000000077", "CW000000098"}
