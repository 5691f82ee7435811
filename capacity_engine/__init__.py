"""Capacity forecasting and scaling decisions on Spark.

The package learns each service component's weekly pattern of CPU, memory
and instance count from historical telemetry, scores nested topology
snapshots against those patterns and turns the result into at most one
scale-up or scale-down action per service.

Layout:

* ``functions``  column expressions: calendar features, capacity headroom,
  timestamp parsing, SQL-callable functions.
* ``sources``    readers and writers: topics, history records, snapshots,
  decided rows, HTTP dispatch.
* ``operators``  DataFrame-to-DataFrame building blocks: topology
  flattening, regression trees, scoring, the vote, actions, history
  generation and data-quality reports.
* ``plans``      whole jobs that read tables from a folder and return or
  write results.
* ``streaming``  the micro-batch decision stream.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
