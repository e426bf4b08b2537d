"""Failures that come together, and changed levels, against plain enumerations."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import prod

import pytest

from condmon.jobs import analytics
from condmon.plans import causes
from tests.conftest import duck

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 20, 8)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sets_match_enumeration(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    names = defaultdict(set)
    for *key, name in duck(data_dir).execute("SELECT * FROM mmat_mnec").fetchall():
        if name is not None and None not in key:
            names[tuple(key)].add(name.replace("\t", " ").replace("\n", " "))
    cases = defaultdict(set)
    sql = """SELECT mncw_comp_code, mncw_mneq_code, mncw_mnec_chkpoint_code, mncw_done_on FROM mmat_mncw
             WHERE mncw_status IN ('DATC', 'DAMC', 'SNAC') AND mncw_done_on IS NOT NULL"""
    for *key, done in duck(data_dir).execute(sql).fetchall():
        if len(names[tuple(key)]) == 1:
            cases[key[0], key[1], done.year, done.month] |= names[tuple(key)]
    held = Counter(s for case in cases.values() for k in range(1, len(case) + 1) for s in combinations(sorted(case), k))
    want = {
        s: (n, n / len(cases) / prod(held[x,] / len(cases) for x in s))
        for s, n in held.items()
        if len(s) > 1 and n >= 3 and 1000 * n >= len(cases)
    }
    got = {tuple(r.elements): (r.cases, r.lift) for r in analytics.elements_failing_together(spark, data_dir).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[s] == (want[s][0], pytest.approx(want[s][1])) for s in want)


def test_no_failures_give_no_sets(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/mmat_mncw.parquet").where("false")
    assert causes.elements_failing_together(orders, spark.read.parquet(f"{sf0001}/mmat_mnec.parquet")).collect() == []


def shifts(points):
    """Best split of (time, reading) pairs by trying each, with exact fractions."""

    def error(part):
        mean = Fraction(sum(part), len(part))
        return sum((x - mean) ** 2 for x in part)

    readings = [Fraction(r) for _, r in points]
    found = []
    for when in sorted({t for t, _ in points}):
        parts = [Fraction(r) for t, r in points if t < when], [Fraction(r) for t, r in points if t >= when]
        if min(map(len, parts)) >= 5:
            found.append((error(parts[0]) + error(parts[1]), when, *(float(sum(p) / len(p)) for p in parts)))
    if not found or len(set(readings)) == 1:
        return None
    least, when, before, after = min(found)
    return len(points), when, before, after, float(1 - least / error(readings))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shifts_match_trying_each_split(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings = ", ".join(f"CASE WHEN mncw_chk1_freq{i} >= 0 AND mncw_chk1_freq{i} <> 999.99 THEN mncw_chk1_freq{i} END" for i in range(1, 7))
    sql = f"""SELECT DISTINCT mncw_comp_code, mncw_mneq_code, mncw_mnec_chkpoint_code, mncw_work_order_no, mncw_done_on,
                     greatest({readings}) FROM mmat_mncw"""
    points = defaultdict(list)
    for *key, order, done, reading in duck(data_dir).execute(sql).fetchall():
        if None not in (*key, order, done, reading):
            points[tuple(key)].append((done, reading))
    want = {k: s for k, p in points.items() if (s := shifts(p))}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in analytics.reading_level_shift(spark, data_dir).collect()}
    assert want and got.keys() == want.keys()
    for key, (n, when, *numbers) in want.items():
        assert got[key][:2] == (n, when) and got[key][2:] == pytest.approx(numbers)


def test_equal_splits_go_to_the_earliest(spark):
    def rows(machine, readings, step):
        return [(machine, f"{machine}{i}", START + i * step, r, None) for i, r in enumerate(readings)]

    # Splitting off the first or the last five of "a" is equally good.
    table = rows("a", ["1"] * 5 + ["3"] * 3 + ["1"] * 5, 20 * DAY)
    table += rows("b", ["2"] * 12, DAY)  # never changes
    table += rows("c", ["1", "2"] * 4 + ["1"], DAY)  # too few
    table += rows("d", ["1", "2", "1", "2", "1", "1", "2", "1", "2", "1"], DAY)  # equal means, one split
    table += rows("e", ["1"] * 5 + ["9"] * 6, DAY)
    table += [("e", "e0", START, "1", "999.99"), ("e", "f", START, "-1", None), ("e", "g", START, None, None)]
    names = "mncw_mneq_code string, mncw_work_order_no string, mncw_done_on timestamp_ntz, a string, b string"
    empty = [f"CAST(NULL AS decimal(10,2)) AS mncw_chk1_freq{i}" for i in range(3, 7)]
    orders = spark.createDataFrame(table, names).selectExpr(
        "'K' AS mncw_comp_code", "'C' AS mncw_mnec_chkpoint_code", "*",
        "CAST(a AS decimal(10,2)) AS mncw_chk1_freq1", "CAST(b AS decimal(10,2)) AS mncw_chk1_freq2", *empty,
    )
    found = {r.equipment_code: r for r in causes.level_shifts(orders).collect()}
    assert {k: (r.points, r.shifted_on) for k, r in found.items()} == {
        "a": (13, START + 5 * 20 * DAY),
        "d": (10, START + 5 * DAY),
        "e": (11, START + 5 * DAY),
    }
    assert found["d"].explained == 0 and (found["e"].level_before, found["e"].level_after, found["e"].explained) == (1, 9, 1)
