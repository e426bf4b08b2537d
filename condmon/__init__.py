"""Condition-monitoring maintenance reporting on Spark.

Work orders for vibration, oil and thermography checks are joined to
effective-dated shop sections, equipment and checkpoint names, labelled as
recheck OK / not OK, analysed, and published as versioned Parquet tables,
tab-separated exports or change streams.

Sub-packages:

* ``sources``   declared input schemas and validated readers
* ``functions`` column expressions (codes, labels, bands, formats)
* ``operators`` reusable DataFrame operators (section validity, lookups,
  gapless serial numbers, latest row per key, upsert)
* ``plans``     the reports and analyses, as DataFrame -> DataFrame functions
* ``sinks``     publishing: staged replace, append, upsert, merge rules,
  manifests, text export, JDBC load
* ``streaming`` Structured Streaming jobs over captured changes
* ``jobs``      runnable jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
