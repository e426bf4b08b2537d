"""Makes this package importable in the Python workers of every executor."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped: set[str] = set()

#: Bytes that travel to Python at once; a longer document travels alone.
BYTES_TOGETHER = "2097152b"
_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPARK_DEFAULT = "67108864b"


def ship_package(spark: SparkSession) -> None:
    """Send the package to all executors, once per application.

    Also lowers the session's bytes per Arrow batch to ``BYTES_TOGETHER``, unless
    they were set to another number than Spark's default: a batch exists several
    times in the executor and in its Python worker.
    """
    if spark.conf.get(_BYTES_SETTING) == _SPARK_DEFAULT:
        spark.conf.set(_BYTES_SETTING, BYTES_TOGETHER)
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{_PACKAGE.name}_package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(_PACKAGE.rglob("*.py")):
            out.write(path, path.relative_to(_PACKAGE.parent))
    sc.addPyFile(str(archive))
    _shipped.add(sc.applicationId)
