"""Unambiguous name lookups.

The form report accepts a dimension name only when exactly one row carries
the key and the name fits a 100-byte text variable. Instead of one query per
report row, the dimension is aggregated once per key and left-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condmon.functions.columns import scrub_breaks


def unique_name_lookup(
    dimension: DataFrame,
    keys: Sequence[str],
    name_col: str,
    out_col: str,
    max_bytes: int = 100,
) -> DataFrame:
    """One row per key of ``dimension`` with its name, or NULL.

    The name is NULL when the key has several rows (even identical ones), when
    the single name is NULL, or when it is longer than ``max_bytes`` UTF-8
    bytes. Tabs and newlines in an accepted name become spaces.
    """
    per_key = dimension.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(name_col).alias("_name")
    )
    accepted = (F.col("_rows") == 1) & (F.octet_length("_name") <= max_bytes)
    return per_key.select(
        *[F.col(k) for k in keys],
        F.when(accepted, scrub_breaks("_name")).alias(out_col),
    )
