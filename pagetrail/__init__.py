"""pagetrail: web-clickstream analytics on Spark.

Browser beacons (JSON documents holding sessions of page actions) are
flattened into a keyed, date-partitioned page-event store; daily reports on
page loads, visitors, sessions, browsers and menu use are computed from that
store and archived so that a rerun adds no duplicates.

Layout:
  sources/    readers for log lines, the event store, dimension and archive tables
  functions/  column expressions (days, row keys, browser families, JSON search)
  operators/  DataFrame -> DataFrame transforms (flattening, metrics, sessions, graphs)
  plans/      jobs with side effects (ingest, upsert, archive sinks) and table-level runs
  streaming/  Structured Streaming variants of ingest and the live counters
"""

__version__ = "0.1.0"
