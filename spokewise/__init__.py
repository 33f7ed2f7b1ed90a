"""spokewise: bike-share trip analytics and trip-duration modelling on Spark.

The package turns raw trip archive rows, station-feed snapshots, hourly weather
documents and holiday calendars into clean tables, a 32-column feature table
and a boosted-tree model of trip duration, with reports on each stage.

Layout:
  sources/    readers for the raw tables (declared schemas, unnesting)
  functions/  column expressions (time, distance, grid cells, hashing)
  operators/  reusable DataFrame operators (dedupe, windows, quantiles, sampling, graph)
  plans/      end-to-end jobs and reports; each public job takes (spark, root)
  streaming/  Structured Streaming variants of the ingest jobs
  tables.py   sinks: partitioned tables, upserts, month replacement, CSV export
"""

__version__ = "0.1.0"
