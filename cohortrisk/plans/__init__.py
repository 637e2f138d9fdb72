"""Named queries over a directory of the service's tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate output is written to a
new directory under ``spark.checkpoint.dir``. If a query can be expressed in SQL, its module defines
the equivalent DuckDB statement as ``<QUERY_NAME>_SQL``.
"""
