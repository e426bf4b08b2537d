"""Built-in column expressions for the maintenance domain.

Everything here returns a :class:`~pyspark.sql.Column` built from
``pyspark.sql.functions`` so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: Recheck status codes: SNC is "recheck OK"; the other three are "not OK".
OK_STATUS = "SNC"
NOT_OK_STATUSES = ("DATC", "DAMC", "SNAC")
REPORTED_STATUSES = (OK_STATUS, *NOT_OK_STATUSES)

#: Report titles by outcome.
OK_REPORT_TITLE = "RECHECK OK DETAIL REPORT"
NOT_OK_REPORT_TITLE = "RECHECK NOT OK DETAIL REPORT"

#: Technique letters (fifth character of the method code) and their labels.
TECHNIQUE_LABELS = {
    "V": "VIBRATION ANALYSIS",
    "O": "OIL ANALYSIS",
    "T": "THERMOGRAPHY",
    "ALL": "ALL",
}

#: Vibration severity limits in mm/sec: Normal below 4.50, Alert from 4.50 to
#: 11.20 inclusive, Alarm above 11.20.
ALERT_FROM = 4.5
ALARM_ABOVE = 11.2


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_timestamp(value: str | _dt.datetime | _dt.date | Column) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Exact seconds from ``start`` to ``end`` as a double, for ``timestamp_ntz``.

    Computed on the day-time interval of ``end - start``, which involves no
    time zone; ``timestampdiff`` would first cast to the session zone and
    miss or add an hour across daylight-saving changes.
    """
    interval = _col(end) - _col(start)
    return interval.cast("interval second").cast("decimal(20,6)").cast("double")


def is_reported(status: ColumnOrName) -> Column:
    """Status is exactly one of the four recheck outcomes."""
    return _col(status).isin(*REPORTED_STATUSES)


def is_ok(status: ColumnOrName) -> Column:
    return _col(status) == F.lit(OK_STATUS)


def is_not_ok(status: ColumnOrName) -> Column:
    return _col(status).isin(*NOT_OK_STATUSES)


def shop_code(equipment_code: ColumnOrName) -> Column:
    """The shop: characters 1-3 of the equipment code."""
    return F.substring(_col(equipment_code), 1, 3)


def technique_code(method_code: ColumnOrName) -> Column:
    """Fifth character of the method code; empty text for a shorter code."""
    return F.substring(_col(method_code), 5, 1)


def technique_letter(method_code: ColumnOrName) -> Column:
    """Fifth character of the method code; NULL when NULL or shorter."""
    c = _col(method_code)
    return F.when(F.length(c) >= 5, F.substring(c, 5, 1))


def technique_label(code: ColumnOrName) -> Column:
    """Label of a technique letter or of ``ALL``; anything else is one space."""
    c = _col(code)
    expr = None
    for key, label in TECHNIQUE_LABELS.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(key), F.lit(label))
    return expr.otherwise(F.lit(" "))


def report_type(status: ColumnOrName) -> Column:
    """Report title of a reported row: OK for SNC, otherwise not OK."""
    return F.when(is_ok(status), F.lit(OK_REPORT_TITLE)).otherwise(F.lit(NOT_OK_REPORT_TITLE))


def scrub_breaks(text: ColumnOrName) -> Column:
    """Turn each newline and each tab into one space (CR stays, runs stay)."""
    return F.translate(_col(text), "\n\t", "  ")


def export_field(value: Column) -> Column:
    """Text of one export field: NULL becomes empty, TAB/LF/CR become spaces."""
    return F.coalesce(F.translate(value.cast("string"), "\t\n\r", "   "), F.lit(""))


def report_date(ts: ColumnOrName) -> Column:
    """Date as ``DD-MON-YYYY`` with an upper-case English month, e.g. 04-JUL-2023.

    The value is first reduced to its date, which carries no time zone.
    """
    return F.upper(F.date_format(_col(ts).cast("date"), "dd-MMM-yyyy"))


def month_start(ts: ColumnOrName) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def vibration_band(
    reading: ColumnOrName, labels: Sequence[str] = ("Normal", "Alert", "Alarm")
) -> Column:
    """Severity band of a reading in mm/sec; NULL for NULL or negative."""
    r = _col(reading)
    normal, alert, alarm = labels
    return (
        F.when(r.isNull() | (r < 0), F.lit(None).cast("string"))
        .when(r < F.lit(ALERT_FROM), F.lit(normal))
        .when(r <= F.lit(ALARM_ABOVE), F.lit(alert))
        .otherwise(F.lit(alarm))
    )


def phase_max(readings: Sequence[ColumnOrName]) -> Column:
    """Largest non-negative, non-NULL reading of a phase; NULL if none.

    Negative values mark failed sensors and are ignored.
    """
    return F.greatest(*[F.when(_col(r) >= 0, _col(r)) for r in readings])


def _escape_backslashes(pattern: Column) -> Column:
    # Spark's LIKE treats backslash as an escape; the form's LIKE has no
    # escape character, so a backslash in a pattern is literal.
    return F.regexp_replace(pattern, r"\\", r"\\\\")


def sql_like(value: ColumnOrName, pattern: str | Column) -> Column:
    """SQL ``LIKE`` without an escape character: ``%`` and ``_`` are wildcards,
    a backslash is literal, matching is case-sensitive and NULL never matches."""
    p = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.like(_col(value), _escape_backslashes(p))


def sql_like_or_all(value: ColumnOrName, pattern: str | Column) -> Column:
    """Form filter: ``ALL`` accepts any non-NULL value, otherwise :func:`sql_like`.

    A NULL pattern matches nothing.
    """
    v = _col(value)
    if isinstance(pattern, str):
        return v.isNotNull() if pattern == "ALL" else sql_like(v, pattern)
    return F.when(pattern == F.lit("ALL"), v.isNotNull()).otherwise(sql_like(v, pattern))
