"""heliomet: Spark jobs for networks of weather and solar-radiation stations.

The package ingests raw data-logger lines, names and conforms their cells,
checks every station-day for completeness, quarantines and repairs bad days,
merges batches into consolidated tables and reports station freshness,
summary statistics and clear-sky irradiance.  Every operator is a
``DataFrame -> DataFrame`` function that handles all stations in one plan.

Layout:

* ``functions``  column expressions (cell splitting, parsing, path rules, solar geometry)
* ``sources``    readers and writers of tables, logger files, snapshots and ledgers
* ``operators``  relational building blocks (catalog, naming, conforming, day checks, merges, monitor)
* ``plans``      end-to-end jobs over a folder of input tables
* ``streaming``  Structured Streaming versions of the live ingest and freshness board
"""

__version__ = "0.1.0"
