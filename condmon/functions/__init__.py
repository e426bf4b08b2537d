"""Column expressions shared by the reports and analyses."""

from condmon.functions.columns import (
    NOT_OK_STATUSES,
    OK_STATUS,
    REPORTED_STATUSES,
    as_timestamp,
    export_field,
    is_not_ok,
    is_ok,
    is_reported,
    month_start,
    phase_max,
    report_date,
    report_type,
    scrub_breaks,
    seconds_between,
    shop_code,
    sql_like,
    sql_like_or_all,
    technique_code,
    technique_label,
    technique_letter,
    vibration_band,
)

__all__ = [
    "NOT_OK_STATUSES",
    "OK_STATUS",
    "REPORTED_STATUSES",
    "as_timestamp",
    "export_field",
    "is_not_ok",
    "is_ok",
    "is_reported",
    "month_start",
    "phase_max",
    "report_date",
    "report_type",
    "scrub_breaks",
    "seconds_between",
    "shop_code",
    "sql_like",
    "sql_like_or_all",
    "technique_code",
    "technique_label",
    "technique_letter",
    "vibration_band",
]
