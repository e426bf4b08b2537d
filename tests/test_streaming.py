"""Streaming jobs: results equal the batch definitions whatever the batching,
arrival order or restarts."""

from __future__ import annotations

import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from condmon.jobs import streams as J
from condmon.operators.upsert import upsert_by_sequence
from condmon.plans.queries_sql import sql_for
from condmon.sources import read_table
from tests.conftest import assert_same_rows

NAMES = ["stream_work_order_upsert", "stream_daily_recheck_counts", "stream_not_ok_alerts"]


@pytest.mark.parametrize("name", NAMES)
def test_single_batch_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(J, name)(spark, sf001), sf001, sql_for(name))


def _split_changes(spark, data_dir, parts=5, seed=7):
    """Copy the change table into ``parts`` files of shuffled sequence
    ranges; re-sent copies may land in different files."""
    inc = read_table(spark, data_dir, "mncw_increment")
    folder = tempfile.mkdtemp(prefix="condmon-changes-")
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    bucketed = inc.withColumn("_part", (F.abs(F.xxhash64("chg_seq", F.rand(seed))) % parts).cast("int"))
    for i, p in enumerate(order):
        _write_flat(bucketed.where(F.col("_part") == p).drop("_part"), folder, f"batch_{i:03d}")
    return folder


def _write_flat(df, folder, name):
    staging = tempfile.mkdtemp(prefix="condmon-stage-")
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    (part,) = glob.glob(f"{staging}/part-*.parquet")
    os.rename(part, f"{folder}/{name}.parquet")


@pytest.mark.parametrize("name", NAMES)
def test_many_batches_any_order(spark, odd, name):
    source = _split_changes(spark, odd)
    got = getattr(J, name)(spark, odd, source_dir=source, file_glob=None, max_files=1)
    assert_same_rows(got, odd, sql_for(name))


@pytest.mark.parametrize("name", NAMES)
def test_resume_after_stop(spark, sf0001, name):
    source = tempfile.mkdtemp(prefix="condmon-resume-")
    out = tempfile.mkdtemp(prefix="condmon-resume-out-")
    inc = read_table(spark, sf0001, "mncw_increment")
    _write_flat(inc.where("chg_seq % 2 = 0"), source, "a")
    getattr(J, name)(spark, sf0001, out_dir=out, source_dir=source, file_glob=None)
    # The second half arrives later (re-sent copies included), then the query resumes.
    _write_flat(inc.where("chg_seq % 2 = 1"), source, "b")
    _write_flat(inc, source, "c")
    got = getattr(J, name)(spark, sf0001, out_dir=out, source_dir=source, file_glob=None)
    assert_same_rows(got, sf0001, sql_for(name))


def test_upsert_by_sequence_ignores_stale_and_repeated(spark):
    # Key (k1, k2); seq NULL marks rows never changed. Values are made up for the test.
    schema = "k1 string, k2 string, v string, s long"
    stored = spark.createDataFrame(
        [("a", "1", "orig", None), ("a", "1", "orig", None), ("a", None, "orig-null", None)], schema
    )
    newer = spark.createDataFrame([("a", "1", "v5", 5), ("a", None, "n3", 3)], schema)
    older = spark.createDataFrame([("a", "1", "v2", 2), ("a", None, "n1", 1)], schema)
    once = upsert_by_sequence(stored, newer, ["k1", "k2"], "s")
    twice = upsert_by_sequence(once, newer, ["k1", "k2"], "s")
    stale = upsert_by_sequence(twice, older, ["k1", "k2"], "s")
    rows = sorted((r.v, r.s if r.s is not None else -1) for r in stale.collect())
    assert rows == [("n3", 3), ("orig-null", -1), ("v5", 5), ("v5", 5)]
