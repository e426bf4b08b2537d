"""Plain text files from a DataFrame of numbered lines.

Lines are put in order in parallel, as pieces of many lines. One task for each
file then writes its pieces to a staging folder made by this run, and the file is
moved into place, replacing an earlier file of the same name, so a rerun
overwrites and never appends.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from condmon.sinks import fs

#: Line numbers that a piece of a file spans.
LINES_TOGETHER = 10_000


def write_text_file(
    lines: DataFrame, target: str, order_col: str = "line_no", text_col: str = "line"
) -> str:
    """Write ``lines`` as one text file at ``target``, in ``order_col`` order."""
    spark = lines.sparkSession
    staging = f"{target}.staging-{uuid.uuid4().hex}"
    pieces = _pieces(lines.select(F.lit("").alias("_name"), order_col, text_col), order_col, text_col)
    _write_whole(pieces.repartition(1).sortWithinPartitions("_piece").select("_text").write, staging)
    (written,) = (f for f in fs.list_files(spark, staging) if fs.is_data_file(f))
    fs.rename_replacing(spark, written, target)
    fs.delete_own(spark, staging)
    return target


def _pieces(lines: DataFrame, order_col: str, text_col: str) -> DataFrame:
    """The lines of each ``_name`` joined in order into numbered pieces."""
    line = F.struct(F.col(order_col).alias("at"), F.coalesce(text_col, F.lit("")).alias("text"))
    return (
        lines.groupBy("_name", F.floor(F.col(order_col) / LINES_TOGETHER).alias("_piece"))
        .agg(F.array_sort(F.collect_list(line)).alias("_lines"))
        .select("_name", "_piece", F.array_join("_lines.text", "\n").alias("_text"))
    )


def _write_whole(writer: DataFrameWriter, folder: str) -> None:
    """Write text without starting a new file after a number of rows."""
    writer.option("maxRecordsPerFile", 0).text(folder)


def safe_name(text: str) -> str:
    """A file-name-safe version of ``text``."""
    return re.sub(r"[^A-Za-z0-9_.-]", "_", text)


def safe_name_column(text: Column) -> Column:
    """:func:`safe_name` as a column expression."""
    return F.regexp_replace(text, r"[^A-Za-z0-9_.-]", "_")


def write_text_files(
    lines: DataFrame,
    folder: str,
    name_col: str,
    order_col: str = "line_no",
    text_col: str = "line",
) -> list[str]:
    """Write one text file per value of ``name_col`` into ``folder``, named by
    that value (letters, digits, ``_``, ``.`` and ``-`` only).

    Returns the written file paths.
    """
    spark = lines.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    pieces = _pieces(lines.withColumn("_name", safe_name_column(F.col(name_col))), order_col, text_col)
    ordered = pieces.repartition("_name").sortWithinPartitions("_name", "_piece").select("_name", "_text")
    _write_whole(ordered.write.partitionBy("_name"), staging)
    written = []
    for part in sorted(f for f in fs.list_files(spark, staging) if fs.is_data_file(f)):
        written.append(f"{folder.rstrip('/')}/{re.search(r'/_name=([^/]*)/', part).group(1)}")
        fs.rename_replacing(spark, part, written[-1])
    fs.delete_own(spark, staging)
    return written


def write_text_parts(
    lines: DataFrame, folder: str, order_col: str = "line_no", text_col: str = "line"
) -> list[str]:
    """Write ``lines`` as sorted part files in ``folder`` (for large exports).

    Lines are range-partitioned by ``order_col`` and sorted within each part,
    so concatenating the part files in name order gives the lines in order;
    many tasks write in parallel. Returns the part files in order.
    """
    spark = lines.sparkSession
    (
        lines.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .select(text_col)
        .write.mode("errorifexists")
        .text(folder)
    )
    return sorted(f for f in fs.list_files(spark, folder) if fs.is_data_file(f))
