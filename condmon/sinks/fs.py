"""Thin helpers over the Hadoop FileSystem of the session, so the same code
works on local disk, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (e.g. ``file:/tmp/x``)."""
    return filesystem(spark, path).makeQualified(_path(spark, path)).toString()


def exists(spark: SparkSession, path: str) -> bool:
    return bool(filesystem(spark, path).exists(_path(spark, path)))


def is_folder(spark: SparkSession, path: str) -> bool:
    return exists(spark, path) and bool(filesystem(spark, path).getFileStatus(_path(spark, path)).isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """All files below ``path``, recursively, as qualified paths."""
    if not exists(spark, path):
        return []
    it = filesystem(spark, path).listFiles(_path(spark, path), True)
    out = []
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return out


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of folder ``path``."""
    if not exists(spark, path):
        return []
    return [s.getPath().getName() for s in filesystem(spark, path).listStatus(_path(spark, path))]


def is_data_file(path: str) -> bool:
    """A Parquet or text part file, not a marker, checksum or hidden file."""
    name = path.rsplit("/", 1)[-1]
    return not name.startswith(("_", ".")) and not name.endswith(".crc")


def write_whole(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` so that the file appears complete or not at all."""
    folder, name = path.rsplit("/", 1)
    written = f"{folder}/.{name}-{uuid.uuid4().hex}"
    write_text(spark, written, text)
    rename_replacing(spark, written, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path``, replacing a previous version of that file."""
    out = filesystem(spark, path).create(_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs = filesystem(spark, path)
    stream = fs.open(_path(spark, path))
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def mkdirs(spark: SparkSession, path: str) -> None:
    filesystem(spark, path).mkdirs(_path(spark, path))


def rename_replacing(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, atomically replacing an existing ``dst``."""
    _rename(spark, src, dst, "OVERWRITE")


def _rename(spark: SparkSession, src: str, dst: str, option: str) -> None:
    jvm = spark._jvm
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        _path(spark, dst).toUri(), spark._jsc.hadoopConfiguration()
    )
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = getattr(rename, option)
    fc.rename(_path(spark, src), _path(spark, dst), options)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging only)."""
    filesystem(spark, path).delete(_path(spark, path), True)
