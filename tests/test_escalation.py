"""Escalation of unresolved failures: hand-written changes, any batching, restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from condmon.jobs.streams import stream_unresolved_failures
from condmon.plans.queries_sql import sql_for
from condmon.sources import read_table
from condmon.streaming.escalation import CHANGE, followed_failures
from tests.conftest import assert_same_rows
from tests.test_streaming import _write_flat

START = dt.datetime(2024, 7, 1)


def _hours(n):
    return START + dt.timedelta(hours=n)


def test_hand_written_changes(spark):
    # Made-up changes: number, hours since the start, equipment, status.
    rows = [
        (1, 0, "passes", "SNAC"),
        (2, 1, "passes again late", "DATC"),
        (3, 2, "passes at the deadline", "DAMC"),
        (4, 3, "passes", "SNC"),
        (5, 3, "nearly passes", "SNAC"),
        (6, 49, "nearly passes", "SNC "),
        (7, 50, "passes at the deadline", "SNC"),
        (8, 50, "passes again late", "SNC"),
        (9, 60, "other", "OPEN"),
        (10, 5, "arrives late", "SNAC"),
        (11, 60, "arrives late", "SNC"),
        (12, 59, None, "SNAC"),
        (13, 20, "waits", "SNAC"),
        (14, 21, "passes while waiting", "SNAC"),
        (15, 22, "passes while waiting", "SNC"),
    ]
    changes = spark.createDataFrame(
        [(n, _hours(h), "K10", f"CW{n}", machine, "CP01", status) for n, h, machine, status in rows],
        "chg_seq long, chg_at timestamp_ntz, company_code string, work_order_no string, "
        "equipment_code string, element_code string, status string",
    )
    assert changes.columns == CHANGE
    got = {r.chg_seq: (r.escalated_at, r.resolved) for r in followed_failures(changes, dt.timedelta(hours=48)).collect()}
    assert got.pop(2) == (_hours(49), True)
    assert got == {
        1: (None, True),
        3: (None, True),
        5: (_hours(60), False),
        10: (_hours(60), False),
        13: (None, False),
        14: (None, True),
    }


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_single_batch_matches_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(stream_unresolved_failures(spark, folder), folder, sql_for("stream_unresolved_failures"))


def test_batches_restarts_and_repeats_change_nothing(spark, sf001):
    source, out = (tempfile.mkdtemp(prefix="condmon-escalation-") for _ in range(2))
    changes = read_table(spark, sf001, "mncw_increment")

    def run():
        return stream_unresolved_failures(spark, sf001, out_dir=out, source_dir=source, file_glob=None, max_files=1)

    first, last = changes.selectExpr("min(chg_seq)", "max(chg_seq)").first()
    ends = [first + (last + 1 - first) * k // 5 for k in range(6)]
    for k in range(5):
        _write_flat(changes.where(f"chg_seq >= {ends[k]} AND chg_seq < {ends[k + 1]}"), source, f"part_{k}")
        if k != 1:  # the third run reads two files, one after the other
            run()
    _write_flat(changes, source, "sent_again")
    assert_same_rows(run(), sf001, sql_for("stream_unresolved_failures"))
