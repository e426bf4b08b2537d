"""Key-based upsert of a batch into stored rows, in DataFrame terms."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _all(conds):
    return reduce(lambda a, b: a & b, conds)


def all_present(keys: Sequence[str]):
    """True when every key column is non-NULL."""
    return _all([F.col(k).isNotNull() for k in keys])


def upsert_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched stored rows by their batch row and add unmatched batch rows.

    ``batch`` must hold at most one row per key. A stored row matches when all
    key parts are non-NULL and equal; each matched stored row (repeats
    included) becomes a copy of the batch row. Batch rows that match nothing,
    and batch rows with a NULL key part, are added once. Stored rows with a
    NULL key part bypass the join entirely, so a hot NULL key cannot skew it.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("upsert needs at least one key column")
    cols = stored.columns
    batch = batch.select(*cols)
    has_key = all_present(keys)
    stored_keyed = stored.where(has_key)
    stored_unkeyed = stored.where(~has_key)

    b = batch.select(F.lit(True).alias("_b"), *[F.col(c).alias(f"_b_{c}") for c in cols])
    match = _all([F.col(k) == F.col(f"_b_{k}") for k in keys])
    hit = F.col("_b").isNotNull()
    merged = stored_keyed.join(b, match, "left").select(
        *[F.when(hit, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in cols]
    )
    return stored_unkeyed.unionByName(merged).unionByName(_unmatched(stored_keyed, b, match, keys, cols))


def _unmatched(stored: DataFrame, batch: DataFrame, match, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` (columns named ``_b_...``) whose key no stored row has.

    Only keys of ``stored`` are read, and reduced to those of the batch first. So
    a small batch is sent to the stored rows, which are neither sorted nor moved.
    """
    batch_keys = batch.select(*[f"_b_{k}" for k in keys])
    found = stored.select(*keys).join(batch_keys, match, "left_semi").distinct()
    return batch.join(found, match, "left_anti").select(*[F.col(f"_b_{c}").alias(c) for c in cols])


def upsert_by_sequence(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], seq: str
) -> DataFrame:
    """Apply changes that carry a sequence number, in any order and any batching.

    ``stored`` has a nullable ``seq`` column: NULL for rows never changed,
    otherwise the sequence number of the change that wrote the row.
    ``batch`` holds at most one change per key (NULL is a key value), each
    with a non-NULL ``seq``.

    A change matches stored rows with equal keys; rows with a NULL key part
    are matched only if a change wrote them (so original rows with a NULL key
    part never match, as in :func:`upsert_rows`). A matched row is replaced
    when the change is newer than the row's own sequence number; a change
    matching nothing is added. Applying the same changes again, or an older
    change after a newer one, therefore has no effect.
    """
    keys = list(keys)
    cols = stored.columns
    batch = batch.select(*cols)
    untouchable = ~all_present(keys) & F.col(seq).isNull()
    fixed = stored.where(untouchable)
    candidates = stored.where(~untouchable)

    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in cols])
    match = _all([F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys])
    newer = F.col(f"_b_{seq}").isNotNull() & (F.col(seq).isNull() | (F.col(f"_b_{seq}") > F.col(seq)))
    merged = candidates.join(b, match, "left").select(
        *[F.when(newer, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in cols]
    )
    return fixed.unionByName(merged).unionByName(_unmatched(candidates, b, match, keys, cols))
