"""forecourt: fuel-station and convenience-shop analytics on Apache Spark.

The library turns raw till exports (pump sales, shop sales), stock snapshots and
a station dimension into cleaned staging tables, station-by-day marts, stock
alerts, data-quality reports, a month-partitioned Parquet lake and repeatable
synthetic history. Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's DataFrame API, so Catalyst plans it and it scales
with the cluster.

Layout:

* ``forecourt.sources``   reading raw tables, JDBC extracts, the sales lake, table writes
* ``forecourt.functions`` column expressions (text cleaning, calendar, seeded draws)
* ``forecourt.operators`` staging, marts, inventory, reports, quality checks, analytics, synthesis
* ``forecourt.plans``     end-to-end jobs and one runnable query per published report
* ``forecourt.streaming`` Structured Streaming versions of the daily mart, lake ingest and monitor
"""

__version__ = "0.1.0"
