"""Jobs about machines: corrected equipment codes and records for crews on site.

Each job writes under a fresh folder (by default inside the session's shared
checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from condmon.jobs import params as P
from condmon.jobs.analytics import checkpoint_recheck_calendar
from condmon.plans import machines
from condmon.sinks import table
from condmon.sources import read_table
from condmon.workspace import new_work_dir

#: Times keep their microseconds, and NULL fields are written.
_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def equipment_code_corrections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find the machines meant by unknown equipment codes; return the corrections.

    Writes them as table ``corrections``, and all work orders with the suggested
    codes as table ``work_orders``.
    """
    folder = out_dir or new_work_dir(spark, "corrections")
    orders = read_table(spark, data_dir, "mmat_mncw")
    table.replace(machines.code_corrections(orders, read_table(spark, data_dir, "mmat_mneq")), f"{folder}/corrections")
    corrections = table.read(spark, f"{folder}/corrections")
    table.replace(machines.corrected_orders(orders, corrections), f"{folder}/work_orders")
    return corrections


def equipment_dossier(spark: SparkSession, data_dir: str, as_of=P.AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write one line of JSON per machine with its names, checkpoints, check plan and
    latest recheck; return the records read back."""
    path = f"{out_dir or new_work_dir(spark, 'dossier')}/machines"
    records = machines.equipment_dossier(
        read_table(spark, data_dir, "mmat_mneq"),
        read_table(spark, data_dir, "mmat_mnec"),
        checkpoint_recheck_calendar(spark, data_dir, as_of),
        read_table(spark, data_dir, "mmat_mncw"),
        as_of,
    )
    records.write.options(**_JSON).json(path)
    return spark.read.schema(records.schema).options(mode="FAILFAST", **_JSON).json(path)
