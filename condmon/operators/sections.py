"""Effective-dated shop sections: which sections are in force when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condmon.functions.columns import as_timestamp, sql_like_or_all


def in_force_at(start: Column, close: Column, instant: Column) -> Column:
    """Validity test: both ends inclusive, NULL close is open, NULL start never valid."""
    return (start <= instant) & (close.isNull() | (close >= instant))


def midnight(ts: Column) -> Column:
    """Midnight that starts the day of ``ts`` (zone independent)."""
    return ts.cast("date").cast("timestamp_ntz")


def active_sections(sections: DataFrame, as_of) -> DataFrame:
    """Distinct section rows in force at the instant ``as_of``."""
    t = as_timestamp(as_of)
    return sections.where(
        in_force_at(F.col("mndp_start_date"), F.col("mndp_close_date"), t)
    ).distinct()


def in_force_on_day(start: Column, close: Column, day: Column) -> Column:
    """The form's test at midnight of the run day: ``start <= day <= nvl(close, day + 1)``."""
    return (start <= day) & (day <= F.coalesce(close, day + F.expr("INTERVAL 1 DAY")))


def sections_in_force_on_day(
    sections: DataFrame,
    run_day,
    company: str | Column,
    department: str | Column = "ALL",
    section: str | Column = "ALL",
) -> DataFrame:
    """Section rows of ``company`` in force at midnight of ``run_day``.

    ``department`` and ``section`` are LIKE patterns or ``ALL``; either way a
    NULL department or section code never qualifies.
    """
    day = midnight(as_timestamp(run_day))
    comp = F.lit(company) if isinstance(company, str) else company
    return sections.where(
        (F.col("mndp_comp_code") == comp)
        & in_force_on_day(F.col("mndp_start_date"), F.col("mndp_close_date"), day)
        & sql_like_or_all(F.col("mndp_dept_code"), department)
        & sql_like_or_all(F.col("mndp_code"), section)
    )
