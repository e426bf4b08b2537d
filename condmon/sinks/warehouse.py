"""Truncate-and-load of a report into a warehouse table over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Warehouse column names of the daily report, which keep the dots, slashes
#: and dashes of the published report layout.
WAREHOUSE_COLUMN_NAMES = {
    "WORK_ORDER_NO": "WORK_ORDER_NO.",
    "PRE_MOTOR_JT_1": "PRE_MOTOR/JT-1",
    "PRE_DRIVEN_EQUIPMENT_JT_2": "PRE_DRIVEN_EQUIPMENT/JT-2",
    "PRE_JT_3": "PRE_JT-3",
    "PRE_JT_4": "PRE_JT-4",
    "PRE_JT_5": "PRE_JT-5",
    "PRE_JT_6": "PRE_JT-6",
    "POST_MOTOR_JT_1": "POST_MOTOR/JT-1",
    "POST_DRIVEN_EQUIPMENT_JT_2": "POST_DRIVEN_EQUIPMENT/JT-2",
    "POST_JT_3": "POST_JT-3",
    "POST_JT_4": "POST_JT-4",
    "POST_JT_5": "POST_JT-5",
    "POST_JT_6": "POST_JT-6",
}


def warehouse_layout(report: DataFrame, names: Mapping[str, str] = WAREHOUSE_COLUMN_NAMES) -> DataFrame:
    """The report under its warehouse column names."""
    return report.select([F.col(c).alias(names.get(c, c)) for c in report.columns])


def truncate_load(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None
) -> None:
    """Empty ``table`` (creating it if missing) and load ``df`` into it.

    With ``truncate`` the table definition is kept and only its rows are
    removed, so grants and column types survive each load.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()
