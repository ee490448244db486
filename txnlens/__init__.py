"""txnlens: cleaning, quality checks and reporting for payment transactions on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's own column
expressions, so Catalyst can push filters into the scan, prune columns and fuse stages.

Sub-packages:

* ``functions`` -- column expressions shared by operators (rounding, text, parsing, bands).
* ``operators`` -- cleaning, features, data-quality checks, reports, views and merges.
* ``sources``   -- readers for landed CSV records, JSON bodies, files and JDBC tables.
* ``sinks``     -- lossless file writers, report export and catalog view publishing.
* ``plans``     -- end-to-end batch jobs and the named queries over a folder of tables.
* ``streaming`` -- Structured Streaming ingest, monitoring and merge jobs.
"""

__version__ = "0.1.0"
