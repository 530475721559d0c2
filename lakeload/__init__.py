"""lakeload: moving and reshaping large Parquet trip data sets with Spark.

The package stages and audits monthly Parquet files, reads them as one table even
when their schemas have drifted, decodes and projects columns, counts and ranks
groups, and writes results flat, partitioned, one file per key or rolled by size,
in batch or incrementally.

Layout:

* ``sources``   – listing, footers, schema unification, scans, catalog bindings
* ``functions`` – column expressions (license decoding, calendar keys, flags)
* ``operators`` – projections, aggregations, data checks and sinks
* ``plans``     – end-to-end jobs: ETL variants, staging audits, trip reports
* ``streaming`` – incremental loads and running aggregates over landing folders
"""

__version__ = "0.1.0"
