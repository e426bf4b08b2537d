"""Greatest row per key, as an aggregation rather than a window.

A ``max`` over a struct is computed partially on the map side, so a key that
holds a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per distinct key (NULL is a key value): the row greatest by
    ``order_cols``, then by the remaining columns, ascending with NULL lowest."""
    keys = list(keys)
    order_cols = [c for c in order_cols if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    ranked = order_cols + rest
    best = F.max(F.struct(*[F.col(c) for c in ranked])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col("_best")[c].alias(c) for c in ranked]).select(
        *df.columns
    )
