"""Reusable DataFrame operators."""

from condmon.operators.latest import latest_per_key
from condmon.operators.lookups import unique_name_lookup
from condmon.operators.sections import active_sections, sections_in_force_on_day
from condmon.operators.serial import serial_number
from condmon.operators.upsert import upsert_rows

__all__ = [
    "active_sections",
    "latest_per_key",
    "sections_in_force_on_day",
    "serial_number",
    "unique_name_lookup",
    "upsert_rows",
]
