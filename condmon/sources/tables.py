"""Validated readers for the input tables.

Each input is read with its declared schema. Before the scan is planned the
stored schema is compared with the declaration, so a missing column or a
column of another type stops the job before anything is written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from condmon.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, declared: StructType, stored: StructType) -> None:
    """Raise :class:`SchemaMismatchError` naming the first offending column."""
    stored_types = {f.name.lower(): f.dataType for f in stored.fields}
    for field in declared.fields:
        found = stored_types.get(field.name.lower())
        if found is None:
            raise SchemaMismatchError(f"{name}: column {field.name} is missing")
        if found != field.dataType:
            raise SchemaMismatchError(
                f"{name}: column {field.name} has type {found.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one input table under its declared schema.

    Only the declared columns are returned, in declared order, so Catalyst can
    prune the Parquet scan to the columns a plan actually uses.
    """
    declared = schema if schema is not None else SCHEMAS[name]
    stored = spark.read.parquet(table_path(data_dir, name))
    check_schema(name, declared, stored.schema)
    return stored.select(*[stored[f.name].alias(f.name) for f in declared.fields])


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several input tables, keyed by name; all are validated first."""
    return {name: read_table(spark, data_dir, name) for name in names}
