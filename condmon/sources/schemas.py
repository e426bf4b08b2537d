"""Declared schemas of the maintenance extracts.

Strings are UTF-8, timestamps carry no time zone, readings and man-hours are
``decimal(10,2)``. Every column is nullable; no key is enforced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_S = StringType()
_T = TimestampNTZType()
_D = DecimalType(10, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_WORK_ORDER_FIELDS = (
    ("mncw_comp_code", _S),
    ("mncw_work_order_no", _S),
    ("mncw_mneq_code", _S),
    ("mncw_mnec_chkpoint_code", _S),
    ("mncw_mnef_mncm_code", _S),
    ("mncw_status", _S),
    ("mncw_group", _S),
    ("mncw_done_on", _T),
    ("mncw_start_time", _T),
    ("mncw_end_time", _T),
    ("mncw_close_date", _T),
    ("mncw_hth_chk1", _S),
    ("mncw_hth_chk2", _S),
    *[(f"mncw_chk1_freq{i}", _D) for i in range(1, 7)],
    *[(f"mncw_chk2_freq{i}", _D) for i in range(1, 7)],
    ("mncw_man_hours", _D),
    ("mncw_analysis", _S),
    ("mncw_countermeasure1", _S),
    ("mncw_work_done_details", _S),
    ("mncw_remarks", _S),
)

#: Work orders: one first check, the repair and a recheck each.
WORK_ORDERS = _struct(*_WORK_ORDER_FIELDS)
WORK_ORDER_COLUMNS = [f.name for f in WORK_ORDERS.fields]

#: Shop sections with their department and validity period.
SECTIONS = _struct(
    ("mndp_comp_code", _S),
    ("mndp_code", _S),
    ("mndp_dept_code", _S),
    ("mndp_start_date", _T),
    ("mndp_close_date", _T),
)

#: Equipment names.
EQUIPMENT = _struct(("mneq_comp_code", _S), ("mneq_code", _S), ("mneq_desc", _S))

#: Checkpoint ("element") names per machine.
CHECKPOINTS = _struct(
    ("mnec_comp_code", _S),
    ("mnec_mneq_code", _S),
    ("mnec_chkpoint_code", _S),
    ("mnec_chkpoint_desc", _S),
)

#: Check plan: how often a checkpoint is to be checked by a method.
CHECK_PLAN = _struct(
    ("mnef_comp_code", _S),
    ("mnef_mneq_code", _S),
    ("mnef_mnec_chkpoint_code", _S),
    ("mnef_mncm_code", _S),
    ("mnef_interval_days", LongType()),
)

#: Captured work order changes: capture order, capture time, operation, then
#: the work order columns.
INCREMENT = _struct(
    ("chg_seq", LongType()),
    ("chg_at", _T),
    ("chg_op", _S),
    *_WORK_ORDER_FIELDS,
)

#: Parameters of submitted form report requests.
REQUESTS = _struct(
    ("req_id", LongType()),
    ("req_user", _S),
    ("req_comp_code", _S),
    ("req_from_date", _T),
    ("req_to_date", _T),
    ("req_group", _S),
    ("req_department", _S),
    ("req_section", _S),
    ("req_technique", _S),
    ("req_run_at", _T),
)

SCHEMAS: dict[str, StructType] = {
    "mmat_mncw": WORK_ORDERS,
    "mmat_mndp": SECTIONS,
    "mmat_mneq": EQUIPMENT,
    "mmat_mnec": CHECKPOINTS,
    "mmat_mnef": CHECK_PLAN,
    "mncw_increment": INCREMENT,
    "recheck_requests": REQUESTS,
}
