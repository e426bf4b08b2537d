"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from condmon.workspace import new_work_dir


def stored(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once and return the written table.

    Later steps then neither compute it again nor depend on executors that may
    be lost, and Spark knows its size when it plans joins with it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
