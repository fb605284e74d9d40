"""panelkit: tidy metric panels on Spark.

Builds, reconciles and models tidy metric tables (organisation x period x
metric, each with numerator, denominator and value) as composable
``DataFrame -> DataFrame`` transforms on the Spark SQL and Spark ML APIs.

Sub-packages:

* ``functions``  column expressions (ratios, financial periods, codes, distances)
* ``sources``    readers that turn raw published layouts into typed tables
* ``operators``  reusable transforms (period roll-ups, windows, joins, geography)
* ``plans``      end-to-end jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
