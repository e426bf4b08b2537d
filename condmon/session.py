"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings for large runs: adaptive execution sizes shuffle partitions from
#: measured data (targeting ``advisory`` bytes each), splits skewed join
#: partitions, and turns joins with a small measured side into broadcasts.
RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED` to a session builder.

    ``shuffle_partitions`` sets the initial shuffle width; adaptive execution
    then coalesces it. For very large inputs choose it so that each partition
    holds a few hundred megabytes before coalescing.
    """
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
