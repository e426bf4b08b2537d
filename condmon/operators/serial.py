"""Gapless serial numbers 1..N in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are instead:

1. collapsed to distinct rows with a copy count, cut into pieces of at most
   ``PIECE`` copies, so many identical rows spread over tasks,
2. range-partitioned and sorted by the full order, then checkpointed to the
   shared checkpoint folder so partition contents and order are fixed,
3. expanded again and given their position in the partition, which
   ``monotonically_increasing_id`` holds,
4. offset by the rows of all earlier partitions of the same group, taken from a
   table with one row per (group, partition).

The result equals ``row_number()`` over the same order, partitioned by the
group columns; identical rows are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from condmon.workspace import shared_dir

PIECE = 10_000


def serial_number(
    df: DataFrame,
    order_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    name: str = "SNO",
) -> DataFrame:
    """Add column ``name`` numbering rows 1..N within each group of
    ``partition_cols``, ordered by ``order_cols`` then every other column, all
    ascending with NULLs first (strings by code point)."""
    shared_dir(df.sparkSession)
    cols = df.columns
    groups = list(partition_cols)
    order = [c for c in order_cols if c not in groups]
    rest = [c for c in cols if c not in groups and c not in order]
    sort_cols = [F.col(c).asc_nulls_first() for c in [*groups, *order, *rest, "_sn_piece"]]

    # Range partitioning samples its input in a separate job; keeping the
    # pieces spares computing the upstream plan twice. The reliable checkpoint
    # below is what later stages depend on.
    copies = F.col("_sn_copies")
    pieces = (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_sn_copies"))
        .withColumn("_sn_piece", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1, F.lit(PIECE).cast("long"))))
        .withColumn("_sn_copies", F.least(copies - F.col("_sn_piece"), F.lit(PIECE)).cast("int"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        fixed = pieces.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols).checkpoint(eager=True)
    finally:
        pieces.unpersist()

    # The partition's number in the upper bits, the row's place in the lower 33.
    place = F.monotonically_increasing_id()
    placed = (
        fixed.select(*cols, F.explode(F.array_repeat(F.lit(0), copies)).alias("_sn_copy"))
        .select(*cols, place.alias("_sn_id"))
        .withColumn("_sn_part", F.shiftright("_sn_id", 33))
    )
    parts = placed.groupBy(*groups, "_sn_part").agg(F.min("_sn_id").alias("_sn_first"), F.count(F.lit(1)).alias("_sn_n"))
    earlier = Window.partitionBy(*groups).orderBy("_sn_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *[F.col(c).alias(f"_sn_o_{c}") for c in groups],
        F.col("_sn_part").alias("_sn_o_part"),
        (F.coalesce(F.sum("_sn_n").over(earlier), F.lit(0)) - F.col("_sn_first") + 1).alias("_sn_shift"),
    )
    same = F.col("_sn_part") == F.col("_sn_o_part")
    for c in groups:
        same &= F.col(c).eqNullSafe(F.col(f"_sn_o_{c}"))
    numbered = placed.join(offsets, same)
    return numbered.select((F.col("_sn_id") + F.col("_sn_shift")).alias(name), *cols)
