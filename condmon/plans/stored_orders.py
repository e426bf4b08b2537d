"""Stored work orders that captured changes are merged into.

Each stored row carries the ``chg_seq`` of the change that wrote it. A change
replaces a row only if it is newer, so changes can be merged in any order, in
any grouping and repeatedly, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from condmon.operators.latest import latest_per_key
from condmon.operators.upsert import upsert_by_sequence
from condmon.plans.changes import WORK_ORDER_KEY
from condmon.sinks import table
from condmon.sources.schemas import WORK_ORDER_COLUMNS

APPLIED_SEQ = "_applied_seq"


def store_work_orders(work_orders: DataFrame, path: str) -> table.Version:
    """Store work orders to which no change has been applied yet."""
    return table.replace(with_sequence(work_orders), path)


def with_sequence(work_orders: DataFrame) -> DataFrame:
    """Work orders as stored before any change."""
    return work_orders.select(*WORK_ORDER_COLUMNS, F.lit(None).cast("long").alias(APPLIED_SEQ))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The newest change of each order, as the row to store."""
    return latest_per_key(changes, WORK_ORDER_KEY, ["chg_seq"]).select(
        *WORK_ORDER_COLUMNS, F.col("chg_seq").alias(APPLIED_SEQ)
    )


def merge(stored: DataFrame, changes: DataFrame, keys=WORK_ORDER_KEY) -> DataFrame:
    """Stored rows after the newest changes."""
    return upsert_by_sequence(stored, changes, keys, APPLIED_SEQ)


def _not_applied(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Changes whose order isn't stored as they, or a later change, left it."""
    keys = {k: f"_stored_{k}" for k in WORK_ORDER_KEY}
    applied = stored.where(F.col(APPLIED_SEQ).isNotNull()).select(
        *[F.col(k).alias(name) for k, name in keys.items()], F.col(APPLIED_SEQ).alias("_stored_seq")
    )
    same = [F.col(k).eqNullSafe(F.col(name)) for k, name in keys.items()]
    return changes.join(applied, [*same, F.col(APPLIED_SEQ) <= F.col("_stored_seq")], "left_anti")


def merge_changes(changes: DataFrame, path: str) -> table.Version:
    """Merge captured changes into the stored work orders at ``path``; only
    files with orders that really change are rewritten, so a rerun rewrites none."""
    spark = changes.sparkSession
    if not table.exists(spark, path):
        raise FileNotFoundError(f"no stored work orders at {path}")
    by_change = F.col(APPLIED_SEQ).isNotNull()
    pending = _not_applied(latest_changes(changes), table.read(spark, path))
    return table.upsert(pending, path, WORK_ORDER_KEY, merge, null_keys_match=by_change)


def stored_work_orders(spark: SparkSession, path: str) -> DataFrame:
    """The current stored work orders."""
    return table.read(spark, path).drop(APPLIED_SEQ)
