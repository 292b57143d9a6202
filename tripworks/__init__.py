"""tripworks: load, model, check and query taxi-trip records with Spark.

The package is organised by role:

- ``functions``  Column expressions (casts, hashes, time buckets, code maps).
- ``operators``  Generic ``DataFrame -> DataFrame`` building blocks
  (projections, filters, joins, aggregates, windows, data-quality checks).
- ``sources`` / ``sinks``  Readers and writers: Parquet, CSV, JSON pages,
  JDBC, catalog views and stored tables.
- ``plans``  The trip warehouse models, the monthly loader, the ride feed
  ingest and the named reports, composed from the operators.
- ``streaming``  Arrival-driven loading of newly landed monthly files.
- ``jobs``  One callable per published job, ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
