"""Captured work order changes: batches, upserts and point-in-time views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condmon.functions.columns import REPORTED_STATUSES, as_timestamp
from condmon.operators.latest import latest_per_key
from condmon.operators.upsert import all_present, upsert_rows
from condmon.sources.schemas import WORK_ORDER_COLUMNS

WORK_ORDER_KEY = ["mncw_comp_code", "mncw_work_order_no"]
REPORT_KEY = ["COMPANY_CODE", "WORK_ORDER_NO"]

#: All statuses a work order can have: the reported ones, open and cancelled.
KNOWN_STATUSES = (*REPORTED_STATUSES, "OPEN", "CNCL")


def latest_change_per_order(increment: DataFrame) -> DataFrame:
    """The change with the highest capture sequence per (company, order
    number), NULL counting as a value; all capture and work order columns."""
    return latest_per_key(increment, WORK_ORDER_KEY, ["chg_seq"])


def upsert_batch(increment: DataFrame) -> DataFrame:
    """The upsert batch of a change set: latest change per key, work order columns."""
    return latest_change_per_order(increment).select(*WORK_ORDER_COLUMNS)


def changes_captured_by(increment: DataFrame, at) -> DataFrame:
    """Changes captured at or before ``at`` (whatever their sequence number)."""
    return increment.where(F.col("chg_at") <= as_timestamp(at))


def merged_work_orders(work_orders: DataFrame, increment: DataFrame) -> DataFrame:
    """Work orders after merging a change set (matches replaced, new orders added)."""
    return upsert_rows(work_orders.select(*WORK_ORDER_COLUMNS), upsert_batch(increment), WORK_ORDER_KEY)


def changed_orders(work_orders: DataFrame, increment: DataFrame) -> DataFrame:
    """Work orders that share their key with a change, NULL counting as a value."""
    keys = increment.select(*[F.col(k).alias(f"_{k}") for k in WORK_ORDER_KEY]).distinct()
    company, number = (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in WORK_ORDER_KEY)
    return work_orders.join(keys, company & number, "left_semi")


def work_orders_as_of_capture(work_orders: DataFrame, increment: DataFrame, at) -> DataFrame:
    """Work orders as they stood at capture time ``at``."""
    return merged_work_orders(work_orders, changes_captured_by(increment, at))


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows added to and removed from a report (NULL equals NULL).

    Both versions are tagged and grouped by all columns in one shuffle, so
    each version is computed once.
    """
    cols = old.columns
    tagged = old.select(*cols, F.lit(1).alias("_in_old"), F.lit(0).alias("_in_new")).unionByName(
        new.select(*cols, F.lit(0).alias("_in_old"), F.lit(1).alias("_in_new"))
    )
    seen = tagged.groupBy(*cols).agg(F.max("_in_old").alias("_o"), F.max("_in_new").alias("_n"))
    return seen.where(F.col("_o") != F.col("_n")).select(
        F.when(F.col("_n") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change"), *cols
    )


def replace_orders_rule(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], partition_columns: Sequence[str]
) -> DataFrame:
    """Merge rule: keep stored rows whose key is absent from the batch (a NULL
    key part is never present), then add every batch row."""
    keys = list(keys) or REPORT_KEY
    present = batch.select(*keys).where(
        all_present(keys)
    )
    kept = stored.join(present, keys, "left_anti").select(*stored.columns)
    return kept.unionByName(batch.select(*stored.columns))


def checked_changes(increment: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Each change once, with the ``reasons`` to set it aside (none: an empty array).

    ``no_key``: company or order number is missing. ``unknown_status``: not one
    of :data:`KNOWN_STATUSES`. ``unknown_order``: an update of an order that is
    neither stored nor named by an earlier change.
    """
    changes = increment.dropDuplicates(["chg_seq"])
    keyed = all_present(WORK_ORDER_KEY)
    named = changes.where(keyed).groupBy(*WORK_ORDER_KEY).agg(F.min("chg_seq").alias("_first"))
    stored = (
        work_orders.select(*WORK_ORDER_KEY)
        .join(named, WORK_ORDER_KEY, "left_semi")
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    orders = named.join(stored, WORK_ORDER_KEY, "left")
    unknown = (F.col("chg_op") == "U") & keyed & F.col("_stored").isNull() & (F.col("_first") == F.col("chg_seq"))
    reasons = F.array_compact(
        F.array(
            F.when(~keyed, "no_key"),
            F.when(unknown, "unknown_order"),
            F.when(~F.coalesce(F.col("mncw_status").isin(*KNOWN_STATUSES), F.lit(False)), "unknown_status"),
        )
    )
    return changes.join(orders, WORK_ORDER_KEY, "left").select(*increment.columns, reasons.alias("reasons"))
