"""Outcome, reading, history and quality analyses against SQL references,
and the approximate analyses against exact values within their error bounds."""

from __future__ import annotations

import pytest
from condmon.jobs import analytics as J
from condmon.plans.queries_sql import sql_for
from tests.conftest import assert_same_rows, duck

EXACT = [
    "recheck_outcome_by_shop_month",
    "recheck_outcome_by_group_technique",
    "repair_effect_by_checkpoint",
    "health_transition_matrix",
    "verdict_band_mismatch",
    "top_equipment_by_not_ok",
    "man_hours_by_department_month",
    "open_recheck_backlog",
    "equipment_latest_health",
    "monthly_alarm_snapshot",
    "repeat_not_ok_rechecks",
    "failure_episodes",
    "time_between_rechecks",
    "reading_trend_by_checkpoint",
    "work_orders_with_department_at_done",
    "orphan_work_orders",
    "duplicate_dimension_keys",
    "conflicting_work_order_versions",
    "section_validity_overlaps",
    "late_changes",
    "vibration_band_counts",
    "department_recheck_kpis",
]


@pytest.mark.parametrize("name", ["repeat_not_ok_rechecks", "failure_episodes", "late_changes", "monthly_alarm_snapshot"])
def test_ordered_scans_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(J, name)(spark, odd), odd, sql_for(name))


def _exact_quantiles(con, sql_values: str, group: str, q: float):
    # Smallest value with at least q * n values <= it, per group, with ranks.
    return con.execute(
        f"""
        WITH v AS ({sql_values}),
        r AS (SELECT {group}, x, row_number() OVER (PARTITION BY {group} ORDER BY x) AS rk,
                     count(*) OVER (PARTITION BY {group}) AS n FROM v)
        SELECT {group}, list(x ORDER BY rk) AS xs, any_value(n) AS n FROM r GROUP BY ALL
        """
    ).fetchall()


def _within(value, xs, q, rank_tol=0.01, value_tol=0.02):
    import math

    n = len(xs)
    exact_rank = max(1, math.ceil(q * n))
    exact = xs[exact_rank - 1]
    if abs(value - exact) <= value_tol * abs(exact):
        return True
    ranks = [i + 1 for i, x in enumerate(xs) if x == value]
    return any(abs(r - exact_rank) <= rank_tol * n for r in ranks)


def test_turnaround_quantiles_within_bounds(spark, sf001):
    got = {(r.company_code, r.shop): r for r in J.recheck_turnaround_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    vals = """SELECT mncw_comp_code AS company_code, substr(mncw_mneq_code, 1, 3) AS shop,
                     epoch(mncw_close_date - mncw_start_time) / 3600.0 AS x
              FROM (SELECT DISTINCT * FROM mmat_mncw WHERE mncw_status IN ('SNC','DATC','DAMC','SNAC'))
              WHERE mncw_start_time IS NOT NULL AND mncw_close_date IS NOT NULL
                AND mncw_close_date >= mncw_start_time"""
    exact = _exact_quantiles(con, vals, "company_code, shop", 0.5)
    assert len(exact) == len(got)
    for comp, shop, xs, n in exact:
        row = got[(comp, shop)]
        assert row.orders == n
        assert _within(row.p50_hours, xs, 0.5)
        assert _within(row.p90_hours, xs, 0.9)


def test_reading_quantiles_within_bounds(spark, sf001):
    got = {(r.technique, r.phase): r for r in J.reading_quantiles_by_technique(spark, sf001).collect()}
    con = duck(sf001)
    vals = []
    for phase, chk in (("PRE", 1), ("POST", 2)):
        cols = ", ".join(f"CASE WHEN mncw_chk{chk}_freq{i} >= 0 THEN mncw_chk{chk}_freq{i} END" for i in range(1, 7))
        vals.append(
            f"SELECT CASE WHEN length(mncw_mnef_mncm_code) >= 5 THEN substr(mncw_mnef_mncm_code, 5, 1) END AS technique,"
            f" '{phase}' AS phase, greatest({cols})::DOUBLE AS x FROM mmat_mncw"
        )
    sql = "SELECT * FROM (" + " UNION ALL ".join(vals) + ") WHERE x IS NOT NULL"
    exact = _exact_quantiles(con, sql, "technique, phase", 0.5)
    assert len(exact) == len(got)
    for tech, phase, xs, n in exact:
        row = got[(tech, phase)]
        assert row.readings == n
        assert _within(row.p50, xs, 0.5)
        assert _within(row.p95, xs, 0.95)


def test_distinct_equipment_within_five_percent(spark, sf001):
    got = J.distinct_equipment_approx(spark, sf001)
    con = duck(sf001)
    exact = {
        (c, s, y): n
        for c, s, y, n in con.execute(
            """SELECT mncw_comp_code, substr(mncw_mneq_code, 1, 3), year(mncw_done_on)::INT,
                      count(DISTINCT mncw_mneq_code)
               FROM mmat_mncw WHERE mncw_comp_code IS NOT NULL AND mncw_mneq_code IS NOT NULL
                 AND mncw_done_on IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    }
    rows = got.collect()
    assert len(rows) == len(exact)
    for r in rows:
        n = exact[(r.company_code, r.shop, r.year)]
        assert abs(r.machines - n) <= max(0.5, 0.05 * n)


def test_history_scans_avoid_unbounded_key_windows(spark, sf001):
    # The per-checkpoint scans window over (key, month) buckets or over one
    # summary row per bucket, never over a whole checkpoint's rows.
    plan = J.failure_episodes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "_cb_bucket" in plan
