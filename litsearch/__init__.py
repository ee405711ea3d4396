"""litsearch: bibliographic ingest and literature search on Spark.

The package turns delivered proceedings and journal XML into a typed article table,
renders it as the flat nineteen-column text table older tools expect, and searches
either table by keyword list, venue list and publication year, scoring and explaining
each keyword hit. Everything is expressed with DataFrame operations so that Catalyst
plans the work and it spreads over a cluster.

Sub-packages:

- ``functions``: Column -> Column building blocks (text rules, XML field access, flat strings).
- ``sources``: readers for deliveries, archives, term lists and article tables.
- ``operators``: DataFrame -> DataFrame steps (ingest, flat rendering, search, audits).
- ``sinks``: table snapshots and spreadsheet-ready reports.
- ``streaming``: incremental ingest of deliveries and standing searches.
- ``plans``: named jobs that read tables from a folder and compose the steps.
"""

__version__ = "0.1.0"
