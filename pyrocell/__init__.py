"""pyrocell: wildfire detection, weather and archive analytics on Spark.

Sub-packages:

* ``functions``  column expressions (grid cells, labels, Julian dates, JSON codecs, URLs)
* ``sources``    readers (Parquet tables, snapshot folders, raw CSV feed lines, SQLite tables)
* ``sinks``      writers (snapshots, safe replace, append, load-once)
* ``operators``  reusable DataFrame transforms (cleaning, dedup, joins, identities, graphs, sketches)
* ``plans``      the batch jobs built from them
* ``streaming``  Structured Streaming jobs over the message topics and feed files

Nothing runs on import; every job takes its inputs, paths and run time as arguments.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
