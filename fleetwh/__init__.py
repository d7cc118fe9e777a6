"""fleetwh: a taxi fleet's data warehouse on Spark DataFrames.

The package loads operational snapshots, XML waybills and tab-separated payment
files, keeps type 2 histories of cars, drivers and clients, folds car status
events into ride facts, and derives the driver and client reports.

Layout:

* ``functions``  column expressions (keys, time slots, tariffs, speeds)
* ``sources``    declared schemas, raw table readers, waybill and payment parsers
* ``operators``  reusable DataFrame steps (history keeping, as-of and interval
  joins, skew-safe ordinals and running sums, gapless numbering, table store)
* ``plans``      the warehouse jobs and the analytical queries built from them
* ``streaming``  Structured Streaming versions of the file and event loads
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
