"""hostpulse: server telemetry analytics on Spark.

A library of DataFrame transformations for fleet telemetry: it splits wide
host samples into per-metric JSON messages, lands those messages as family
tables, joins the families back by host and time, aggregates sliding windows,
labels every window against thresholds and derives audits, rollups and
streaming variants of the same reports.

Subpackages:

* ``functions``  column expressions: parsing clock text and measures, JSON
  encoding and decoding, exact half-up rounding.
* ``sources``    readers and writers: Parquet tables, CSV family files and
  reports, topic transports.
* ``operators``  DataFrame -> DataFrame building blocks: key joins, sliding
  windows, alert rules, validation, sequence analytics.
* ``plans``      whole jobs, each a function of ``(spark, data_dir)``.
* ``streaming``  Structured Streaming jobs over the message log.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
