"""Named jobs: each reads the tables it needs from a folder and composes the steps.

Every job is a function ``(spark, data_dir, **parameters) -> DataFrame``; tables are
read as ``<data_dir>/<table>.parquet``. Jobs with a stated result have a SQL twin
beside them (a ``*_SQL`` constant), written for DuckDB over the same tables, which the
tests compare against.
"""
