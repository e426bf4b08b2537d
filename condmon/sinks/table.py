"""Versioned Parquet tables with atomic publication.

A table at ``path`` is laid out as::

    data/write_id=<id>/[<partition>=<value>/...]part-*.parquet   immutable data files
    files/part-*.parquet       table ``(version, file)``: the files each version adds
    _commits/<version>.json    one small file per version, created once
    _symlink_format_manifest/manifest   a version's files, for outside readers

Every write puts new data files into a fresh ``write_id`` folder, adds their names
to ``files``, and then publishes a new version by creating its commit file. An
append only adds names; other writes list all files of the new version, which
starts over with them (its ``base``). So the cost of an append doesn't grow with
the table. Readers read exactly the files of the latest version, so a run that
stops while writing leaves the live table complete; a rerun starts over. Nothing
is ever deleted: files of replaced versions stay until an operator removes them.
One writer at a time may write a table.

Operations mirror the refresh modes of the reports: replace (optionally
partitioned), append, upsert by key and replace-where. Upsert and replace-where
rewrite only the files holding affected rows.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from condmon.operators.upsert import all_present, upsert_rows
from condmon.sinks import fs

WRITE_ID = "write_id"
FILE_COL = "_file"


FILE_LIST = "version long, file string"


@dataclass(frozen=True)
class Version:
    """One published version of a table.

    Its files are those that the versions from ``base`` on have added, but for the
    numbers in ``stopped``, whose runs ended before they were published.
    """

    number: int
    base: int
    stopped: tuple[int, ...]
    partition_columns: tuple[str, ...]
    schema: StructType
    operation: str = ""
    extra: dict = field(default_factory=dict)


def _commit_name(n: int) -> str:
    return f"{n:020d}.json"


def latest_version(spark: SparkSession, path: str) -> Version | None:
    """The current version of the table at ``path``, or None if unpublished."""
    names = [n for n in fs.list_names(spark, f"{path}/_commits") if n.endswith(".json")]
    if not names:
        return None
    last = max(names)
    doc = json.loads(fs.read_text(spark, f"{path}/_commits/{last}"))
    return Version(
        number=doc["version"],
        base=doc["base"],
        stopped=tuple(doc["stopped"]),
        partition_columns=tuple(doc["partition_columns"]),
        schema=StructType.fromJson(doc["schema"]),
        operation=doc.get("operation", ""),
        extra=doc.get("extra", {}),
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a version of the table has been published."""
    return latest_version(spark, path) is not None


def file_list(spark: SparkSession, path: str, version: Version) -> DataFrame:
    """The data files of a version, relative to the table, in a column ``file``."""
    listed = spark.read.schema(FILE_LIST).parquet(f"{path}/files")
    own = F.col("version").between(version.base, version.number) & ~F.col("version").isin(*version.stopped)
    return listed.where(own).select("file")


def _names(files: DataFrame) -> list[str]:
    # Spark's reader takes the files to open as a list of paths.
    return [r.file for r in files.collect()]


def current_files(spark: SparkSession, path: str) -> list[str]:
    """Qualified paths of the data files of the current version."""
    v = latest_version(spark, path)
    if v is None:
        return []
    root = fs.qualify(spark, path)
    return [f"{root}/{name}" for name in _names(file_list(spark, path, v))]


def _read_schema(v: Version) -> StructType:
    fields = list(v.schema.fields)
    extra = [StructField(WRITE_ID, StringType(), True)] + [v.schema[c] for c in v.partition_columns]
    data = [f for f in fields if f.name not in v.partition_columns]
    return StructType(data + extra)


def read(
    spark: SparkSession,
    path: str,
    with_file: bool = False,
    partitions: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """The current version as a DataFrame, read with its recorded schema.

    Partition columns keep their type (a text ``07`` stays ``07``).
    With ``with_file`` a column ``_file`` holds each row's data file.
    ``partitions`` restricts the read to files whose partition values are
    among the given ones (files of other partitions are not opened).
    """
    v = latest_version(spark, path)
    if v is None:
        raise FileNotFoundError(f"no published table at {path}")
    names = _names(file_list(spark, path, v))
    if partitions:
        names = [name for name in names if _in_partitions(name, partitions)]
    return _read_files(spark, path, v, names, with_file)


def _read_files(spark: SparkSession, path: str, v: Version, names: Sequence[str], with_file: bool = False) -> DataFrame:
    root = fs.qualify(spark, path)
    cols = [f.name for f in v.schema.fields]
    if not names:
        empty = spark.createDataFrame([], v.schema)
        return empty.withColumn(FILE_COL, F.lit(None).cast("string")) if with_file else empty
    df = (
        spark.read.schema(_read_schema(v))
        .option("basePath", f"{root}/data")
        .parquet(*[f"{root}/{name}" for name in names])
    )
    return df.select(*cols, _relative().alias(FILE_COL)) if with_file else df.select(*cols)


def _relative() -> Column:
    """Each row's data file, relative to the table; Spark gives it in URL encoding."""
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return F.concat(F.lit(f"data/{WRITE_ID}="), F.substring_index(F.url_decode(encoded), f"/data/{WRITE_ID}=", -1))


def _in_partitions(rel_file: str, partitions: dict[str, Sequence[str]]) -> bool:
    parts = dict(map(unquote, seg.split("=", 1)) for seg in rel_file.split("/") if "=" in seg)
    return all(parts.get(c) in {str(x) for x in values} for c, values in partitions.items())


def _write_files(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Write ``df`` into a fresh write folder; return its ``file`` names relative to the table."""
    spark = df.sparkSession
    root = fs.qualify(spark, path)
    write_id = uuid.uuid4().hex
    target = f"{root}/data/{WRITE_ID}={write_id}"
    if partition_by:
        # Group rows of a partition into few tasks (adaptive execution splits
        # a large partition and merges small ones), so each partition gets a
        # few well-sized files instead of one file per task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    files = [f for f in fs.list_files(spark, target) if fs.is_data_file(f)]
    return spark.createDataFrame([(f[len(root) + 1 :],) for f in files], "file string").coalesce(1)


def _commit(
    spark: SparkSession,
    path: str,
    previous: Version | None,
    files: DataFrame,
    partition_by: Sequence[str],
    schema: StructType,
    operation: str,
    extra: dict | None = None,
    adds: bool = False,
) -> Version:
    """Publish a version with ``files``; with ``adds``, besides those of ``previous``."""
    last = -1 if previous is None else previous.number
    # A run that stopped before its commit may have listed files under these numbers.
    listed = fs.exists(spark, f"{path}/files/_SUCCESS")
    left = spark.read.schema(FILE_LIST).parquet(f"{path}/files").where(F.col("version") > last) if listed else None
    stopped = sorted(r.version for r in left.select("version").distinct().collect()) if left is not None else []
    number = max([last, *stopped]) + 1
    files.select(F.lit(number).cast("long").alias("version"), "file").write.mode("append").parquet(f"{path}/files")
    doc = {
        "version": number,
        "base": previous.base if adds else number,
        "stopped": [*previous.stopped, *stopped] if adds else [],
        "operation": operation,
        "committed_at": time.time(),
        "partition_columns": list(partition_by),
        "schema": json.loads(schema.json()),
        "extra": extra or {},
    }
    fs.mkdirs(spark, f"{path}/_commits")
    fs.write_whole(spark, f"{path}/_commits/{_commit_name(number)}", json.dumps(doc))
    return latest_version(spark, path)


def write_manifest(spark: SparkSession, path: str) -> str:
    """Write the current version's data files, one qualified path per line.

    Readers other than this library find the table by it. Every write but an
    append with ``manifest=False`` does this on its own.
    """
    target = f"{path}/_symlink_format_manifest/manifest"
    fs.write_text(spark, target, "\n".join(current_files(spark, path)) + "\n")
    return target


def _check_partitions(df: DataFrame, partition_by: Sequence[str]) -> None:
    for c in partition_by:
        if c not in df.columns:
            raise ValueError(f"partition column {c} is not a column of the data")


def replace(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    extra: dict | None = None,
    before_commit: Callable[[], None] | None = None,
) -> Version:
    """Publish ``df`` as the whole new content of the table.

    The new files are written completely before the version switches, so
    ``df`` may be computed from the table itself, and a failure leaves the
    previous version in place. Partitions missing from ``df`` disappear.
    ``before_commit`` runs after the files are written and before the
    switch (for checks on the written files); if it raises, nothing is
    published.
    """
    spark = df.sparkSession
    _check_partitions(df, partition_by)
    previous = latest_version(spark, path)
    files = _write_files(df, path, partition_by)
    if before_commit is not None:
        before_commit()
    version = _commit(spark, path, previous, files, partition_by, df.schema, "replace", extra)
    write_manifest(spark, path)
    return version


def append(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, manifest: bool = True) -> Version:
    """Add the rows of ``df`` as new files; existing files stay as they are.

    The manifest for outside readers names all files again. Where many small
    appends follow each other, leave it out and call :func:`write_manifest` once.
    """
    spark = df.sparkSession
    previous = latest_version(spark, path)
    if previous is None:
        return replace(df, path, partition_by or ())
    parts = previous.partition_columns if partition_by is None else tuple(partition_by)
    if tuple(parts) != tuple(previous.partition_columns):
        raise ValueError(f"table is partitioned by {previous.partition_columns}, not {parts}")
    df = df.select(*[f.name for f in previous.schema.fields])
    files = _write_files(df, path, parts)
    version = _commit(spark, path, previous, files, parts, previous.schema, "append", adds=True)
    if manifest:
        write_manifest(spark, path)
    return version


def _rewrite_files(path: str, previous: Version, affected: DataFrame, new_rows: DataFrame, operation: str) -> Version:
    """Publish a version in which the ``affected`` files of ``previous`` are
    replaced by new files holding ``new_rows``; all other files are kept."""
    spark = new_rows.sparkSession
    kept = file_list(spark, path, previous).join(affected, "file", "left_anti")
    files = kept.unionByName(_write_files(new_rows, path, previous.partition_columns)).coalesce(1)
    version = _commit(spark, path, previous, files, previous.partition_columns, previous.schema, operation)
    write_manifest(spark, path)
    return version


def _files_of(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(FILE_COL).alias("file")).distinct()


def upsert(
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    merge: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = upsert_rows,
    null_keys_match: Column | None = None,
) -> Version:
    """Merge ``batch`` (one row per key) into the table by ``keys``.

    Stored rows whose key parts are all non-NULL and equal to a batch row's
    are replaced by that batch row, wherever their partition; other batch
    rows are added. Only the files holding replaced rows are rewritten.
    ``merge`` combines the rows of those files with the batch. Stored rows for
    which ``null_keys_match`` holds are also found by equal NULL key parts.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("an upsert needs key columns")
    spark = batch.sparkSession
    previous = latest_version(spark, path)
    if previous is None:
        return replace(batch, path)
    cols = [f.name for f in previous.schema.fields]
    # The batch is used twice (to find affected files, then to merge): keep
    # it for the duration of the call instead of computing it twice.
    batch = batch.select(*cols).persist()
    try:
        stored = read(spark, path, with_file=True)
        batch_keys = batch.select(*[F.col(k).alias(f"_b_{k}") for k in keys])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys])
        findable = all_present(keys)
        if null_keys_match is not None:
            findable |= null_keys_match
        affected = _files_of(stored.where(findable).join(batch_keys, same, "left_semi")).persist()
        old_rows = _read_files(spark, path, previous, _names(affected))
        merged = merge(old_rows, batch, keys)
        return _rewrite_files(path, previous, affected, merged, "upsert")
    finally:
        batch.unpersist()


def replace_where(new_rows: DataFrame, path: str, condition) -> Version:
    """Replace the rows matching ``condition`` by ``new_rows``; rewrite only
    the files holding matching rows."""
    spark = new_rows.sparkSession
    if latest_version(spark, path) is None:
        return replace(new_rows, path)
    previous = latest_version(spark, path)
    cols = [f.name for f in previous.schema.fields]
    stored = read(spark, path, with_file=True)
    affected = _files_of(stored.where(condition)).persist()
    rest = _read_files(spark, path, previous, _names(affected)).where(~F.coalesce(condition, F.lit(False)))
    return _rewrite_files(path, previous, affected, rest.unionByName(new_rows.select(*cols)), "replace_where")


MergeRule = Callable[[DataFrame, DataFrame, Sequence[str], Sequence[str]], DataFrame]


def reprocess(
    batch: DataFrame, path: str, rule: MergeRule, keys: Sequence[str] = (), partition_by=None
) -> Version:
    """Replace the table by what ``rule(stored, batch, keys, partition_columns)`` returns."""
    if not callable(rule):
        raise ValueError("a merge rule must be a callable")
    spark = batch.sparkSession
    previous = latest_version(spark, path)
    if previous is None:
        raise FileNotFoundError(f"no published table at {path}")
    parts = previous.partition_columns if partition_by is None else tuple(partition_by)
    result = rule(read(spark, path), batch, list(keys), list(parts))
    if not isinstance(result, DataFrame):
        raise TypeError("a merge rule must return a DataFrame")
    ordered = [f.name for f in previous.schema.fields]
    if sorted(result.columns) == sorted(ordered):
        result = result.select(*ordered)
    return replace(result, path, parts)


def manifest(spark: SparkSession, path: str) -> DataFrame:
    """The current version's data files with partition values and row counts."""
    v = latest_version(spark, path)
    if v is None:
        raise FileNotFoundError(f"no published table at {path}")
    root = fs.qualify(spark, path)
    counted = read(spark, path, with_file=True).groupBy(F.col(FILE_COL).alias("file")).agg(F.count(F.lit(1)).alias("rows"))

    def value(column: str) -> Column:
        part = F.regexp_extract("file", f"/{re.escape(quote(column))}=([^/]*)/", 1)
        plain = F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))
        return F.when(part != "__HIVE_DEFAULT_PARTITION__", plain).alias(column)

    return (
        file_list(spark, path, v)
        .join(counted, "file", "left")
        .select(
            F.concat(F.lit(f"{root}/"), "file").alias("file_path"),
            *[value(c) for c in v.partition_columns],
            F.coalesce("rows", F.lit(0)).alias("rows"),
        )
    )
