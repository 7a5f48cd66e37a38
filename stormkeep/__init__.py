"""stormkeep: keep a lake of yearly, periodically revised release files in step
with partitioned Parquet tables, and answer questions about them with Spark.

Subpackages:

* ``sources``   -- reading release rows, lake listings, index pages; Parquet/CSV sinks
* ``functions`` -- column expressions that clean timestamps, months and money text
* ``operators`` -- DataFrame transforms: validation, curation, analytics, numbering
* ``plans``     -- multi-step jobs: the store, loads, refreshes, layouts, named jobs
* ``streaming`` -- Structured Streaming ingestion of landed releases
"""

__version__ = "0.1.0"
