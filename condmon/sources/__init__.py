"""Input tables: declared schemas and validated readers."""

from condmon.sources.schemas import (
    CHECKPOINTS,
    EQUIPMENT,
    INCREMENT,
    REQUESTS,
    SCHEMAS,
    SECTIONS,
    WORK_ORDER_COLUMNS,
    WORK_ORDERS,
)
from condmon.sources.tables import SchemaMismatchError, read_table, read_tables, table_path

__all__ = [
    "CHECKPOINTS",
    "EQUIPMENT",
    "INCREMENT",
    "REQUESTS",
    "SCHEMAS",
    "SECTIONS",
    "WORK_ORDERS",
    "WORK_ORDER_COLUMNS",
    "SchemaMismatchError",
    "read_table",
    "read_tables",
    "table_path",
]
