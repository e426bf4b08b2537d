"""Ordered scans (previous row, running count, running max) without putting
a whole key, or the whole table, into one task.

Each scan runs in two levels. Rows are first cut into buckets that follow the
order (a month of the order timestamp, or a quantile range of a sequence
number); a window inside each bucket does the local work. A second window
runs over a small table with one summary row per bucket, and its result is
joined back. A checkpoint with a third of all rows therefore spreads over as
many tasks as it has buckets, and the per-key window over summaries holds at
most one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _eq_null_safe(right_prefix: str, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{right_prefix}{c}"))
    return cond


def previous_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    payload: Sequence[str],
    bucket: Column,
    out: str = "previous",
) -> DataFrame:
    """Add struct column ``out`` holding ``order_col`` and ``payload`` of the
    previous row of the same key (greatest ``order_col`` below this row's).

    ``df`` must hold at most one row per (key, ``order_col``) value, and
    ``bucket`` must not decrease as ``order_col`` increases (for example the
    month of a timestamp). The first row of a key gets NULL.
    """
    keys = list(keys)
    fields = [order_col, *payload]
    data = df.withColumn("_pk_bucket", bucket)
    value = F.struct(*[F.col(c) for c in fields])
    local = data.withColumn(
        "_pk_local",
        F.lag(value).over(Window.partitionBy(*keys, "_pk_bucket").orderBy(order_col)),
    )
    summary = data.groupBy(*keys, "_pk_bucket").agg(F.max(value).alias("_pk_last"))
    summary = summary.select(
        *[F.col(k).alias(f"_pk_r_{k}") for k in keys],
        F.col("_pk_bucket").alias("_pk_r_bucket"),
        F.lag("_pk_last").over(Window.partitionBy(*keys).orderBy("_pk_bucket")).alias("_pk_before"),
    )
    joined = local.join(
        summary,
        _eq_null_safe("_pk_r_", keys) & (F.col("_pk_bucket") == F.col("_pk_r_bucket")),
        "inner",
    )
    return joined.withColumn(out, F.coalesce("_pk_local", "_pk_before")).select(*df.columns, out)


def count_before_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    flag: Column,
    bucket: Column,
    out: str = "count_before",
) -> DataFrame:
    """Add ``out``: how many rows of the same key, strictly earlier in
    ``order_cols`` (a total order within the key), satisfy ``flag``.

    ``bucket`` must not decrease along the order.
    """
    keys = list(keys)
    data = df.withColumn("_cb_bucket", bucket).withColumn("_cb_flag", flag.cast("long"))
    before = Window.partitionBy(*keys, "_cb_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = data.withColumn("_cb_local", F.coalesce(F.sum("_cb_flag").over(before), F.lit(0)))
    totals = data.groupBy(*keys, "_cb_bucket").agg(F.sum("_cb_flag").alias("_cb_n"))
    earlier = Window.partitionBy(*keys).orderBy("_cb_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *[F.col(k).alias(f"_cb_r_{k}") for k in keys],
        F.col("_cb_bucket").alias("_cb_r_bucket"),
        F.coalesce(F.sum("_cb_n").over(earlier), F.lit(0)).alias("_cb_offset"),
    )
    joined = local.join(
        offsets,
        _eq_null_safe("_cb_r_", keys) & (F.col("_cb_bucket") == F.col("_cb_r_bucket")),
        "inner",
    )
    return joined.withColumn(out, F.col("_cb_offset") + F.col("_cb_local")).select(*df.columns, out)


def events_around_in_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], event: Column, bucket: Column
) -> DataFrame:
    """Add ``before`` and ``after``: the nearest events of the same key up to and
    from each row on, in the order of ``order_cols``.

    ``event`` is a struct, NULL for rows without one, that begins with the first of
    ``order_cols``. ``bucket`` must not decrease along the order. Keys aren't NULL.
    """
    keys = list(keys)
    data = df.withColumn("_ea_event", event).withColumn("_ea_bucket", bucket)
    within = Window.partitionBy(*keys, "_ea_bucket").orderBy(*order_cols)
    every = Window.partitionBy(*keys).orderBy("_ea_bucket")
    first, last = Window.unboundedPreceding, Window.unboundedFollowing
    local = data.withColumn(
        "_ea_last", F.last("_ea_event", ignorenulls=True).over(within.rowsBetween(first, 0))
    ).withColumn("_ea_next", F.first("_ea_event", ignorenulls=True).over(within.rowsBetween(0, last)))
    ends = data.groupBy(*keys, "_ea_bucket").agg(F.min("_ea_event").alias("low"), F.max("_ea_event").alias("high"))
    ends = ends.select(
        *keys,
        "_ea_bucket",
        F.last("high", ignorenulls=True).over(every.rowsBetween(first, -1)).alias("_ea_earlier"),
        F.first("low", ignorenulls=True).over(every.rowsBetween(1, last)).alias("_ea_later"),
    )
    return local.join(ends, [*keys, "_ea_bucket"]).select(
        *df.columns,
        F.coalesce("_ea_last", "_ea_earlier").alias("before"),
        F.coalesce("_ea_next", "_ea_later").alias("after"),
    )


def max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out: str = "max_before",
    buckets: int = 1024,
) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among rows with a smaller
    ``order_col`` over the whole table (NULL if none).

    ``order_col`` must be unique and numeric. Buckets are quantile ranges
    of ``order_col``, assigned by binary search (``Bucketizer``).
    """
    points = [i / buckets for i in range(1, buckets)]
    # Computed once and embedded as a literal: the bounds must be identical
    # wherever the plan uses them, also if a stage is recomputed. At most
    # ``buckets - 1`` values come back to the driver.
    found = df.agg(F.percentile_approx(order_col, points, 10 * buckets)).first()[0] or [0.0]
    splits = [float("-inf"), *sorted({float(b) for b in found}), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_mb_key", outputCol="_mb_bucket")
    data = (
        bucketizer.transform(df.withColumn("_mb_key", F.col(order_col).cast("double")))
        .withColumn("_mb_bucket", F.col("_mb_bucket").cast("int"))
        .drop("_mb_key")
    )
    before = Window.partitionBy("_mb_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = data.withColumn("_mb_local", F.max(value_col).over(before))
    totals = data.groupBy("_mb_bucket").agg(F.max(value_col).alias("_mb_max"))
    earlier = Window.orderBy("_mb_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_mb_bucket").alias("_mb_r_bucket"),
        F.max("_mb_max").over(earlier).alias("_mb_before"),
    )
    joined = local.join(F.broadcast(offsets), F.col("_mb_bucket") == F.col("_mb_r_bucket"), "inner")
    return joined.withColumn(out, F.greatest("_mb_local", "_mb_before")).select(*df.columns, out)


def sums_in_key(
    df: DataFrame, keys: Sequence[str], order_col: str, values: Sequence[str], bucket: Column
) -> DataFrame:
    """Add ``<value>_before`` and ``<value>_total`` for each of ``values``: its sum
    over the earlier rows of the same key, and over all of them.

    ``df`` must hold at most one row per (key, ``order_col``) value, and ``bucket``
    must not decrease as ``order_col`` increases. Keys aren't NULL.
    """
    keys = list(keys)
    data = df.withColumn("_sk_bucket", bucket)
    within = Window.partitionBy(*keys, "_sk_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = data.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"_sk_local_{v}") for v in values])
    every = Window.partitionBy(*keys)
    earlier = every.orderBy("_sk_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = data.groupBy(*keys, "_sk_bucket").agg(*[F.sum(v).alias(v) for v in values])
    offsets = buckets.select(
        *keys,
        "_sk_bucket",
        *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_sk_offset_{v}") for v in values],
        *[F.sum(v).over(every).alias(f"{v}_total") for v in values],
    )
    return local.join(offsets, [*keys, "_sk_bucket"]).select(
        *df.columns,
        *[(F.col(f"_sk_local_{v}") + F.col(f"_sk_offset_{v}")).alias(f"{v}_before") for v in values],
        *[f"{v}_total" for v in values],
    )
