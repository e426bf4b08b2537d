"""Refresh of named outputs: full replace or the configured merge.

Each output has an :class:`OutputSpec`. A run replaces the whole table when
it is a history load, when the refresh type is ``replace`` or when the table
does not exist yet; otherwise it applies the merge type:

* ``add_rows``         append the rows, removing nothing
* ``add_rows_upsert``  upsert by the primary keys (the batch is first
  reduced to one row per key)
* ``process``          replace the table by what a merge rule returns

Every specification is checked before anything is written: an unknown
refresh or merge type, an upsert without keys or a ``process`` without a
callable merge rule raises :class:`ValueError`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from condmon.operators.latest import latest_per_key
from condmon.sinks import table
from condmon.sinks.table import MergeRule

REFRESH_TYPES = ("replace", "merge")
MERGE_TYPES = ("add_rows", "add_rows_upsert", "process")


@dataclass(frozen=True)
class OutputSpec:
    """How one named output is stored and refreshed."""

    primary_keys: Sequence[str] = ()
    refresh_type: str = "replace"
    merge_type: str = ""
    partition_columns: Sequence[str] = ()
    merge_rule: MergeRule | None = None
    #: Columns that order duplicate keys of an upsert batch; the greatest
    #: row (by these, then all other columns) is kept.
    upsert_order: Sequence[str] = field(default=())


def validate(spec: OutputSpec, name: str = "output") -> None:
    """Reject a specification that could not be applied."""
    if spec.refresh_type not in REFRESH_TYPES:
        raise ValueError(f"{name}: unknown refresh type {spec.refresh_type!r}")
    if spec.refresh_type == "merge":
        if spec.merge_type not in MERGE_TYPES:
            raise ValueError(f"{name}: unknown merge type {spec.merge_type!r}")
        if spec.merge_type == "add_rows_upsert" and not spec.primary_keys:
            raise ValueError(f"{name}: an upsert needs primary keys")
        if spec.merge_type == "process" and not callable(spec.merge_rule):
            raise ValueError(f"{name}: merge type 'process' needs a callable merge rule")


def refresh_output(history_load: bool, spec: OutputSpec, df: DataFrame, path: str) -> str:
    """Refresh one output; returns the action taken."""
    validate(spec)
    spark = df.sparkSession
    if history_load or spec.refresh_type == "replace" or not table.exists(spark, path):
        table.replace(df, path, spec.partition_columns)
        return "replace"
    if spec.merge_type == "add_rows":
        table.append(df, path, spec.partition_columns)
    elif spec.merge_type == "add_rows_upsert":
        batch = latest_per_key(df, spec.primary_keys, spec.upsert_order)
        table.upsert(batch, path, spec.primary_keys)
    else:
        table.reprocess(df, path, spec.merge_rule, spec.primary_keys, spec.partition_columns)
    return spec.merge_type


def refresh_outputs(
    history_load: bool,
    specs: Mapping[str, OutputSpec],
    outputs: Mapping[str, DataFrame],
    root: str,
) -> dict[str, str]:
    """Refresh every named output under ``root/<name>``; all specs are
    validated before the first write. Returns the action per output."""
    for name in outputs:
        if name not in specs:
            raise ValueError(f"{name}: no output specification")
        validate(specs[name], name)
    return {
        name: refresh_output(history_load, specs[name], df, f"{root.rstrip('/')}/{name}")
        for name, df in outputs.items()
    }
