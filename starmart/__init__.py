"""starmart: a PySpark dimensional analytics engine for pet-store sales.

Sales land from delimited export files as text-only records.  The library
parses and keys them into a star schema (six dimensions and one fact), builds
six reporting marts with top-k, trend and by-country reports, checks the data
at every layer and refreshes the whole model repeatably, in batch or from a
stream.  Everything runs as DataFrame / Spark SQL plans.

Layout:

* ``functions``  column expressions: surrogate keys, text parsing, calendar keys
* ``operators``  DataFrame -> DataFrame builders: staging, dimensions, fact,
  marts, reports, checks and analytics
* ``sources``    readers and writers: landing files, CSV, JDBC, the warehouse
* ``plans``      jobs: one function per query taking ``(spark, data_dir)``,
  plus the refresh pipelines
* ``streaming``  Structured Streaming versions of the landing and mart jobs
"""

__version__ = "0.1.0"
