"""Predefined reports and jobs over a directory of tables, each a function of ``(spark, data_dir)``.

The input directory is read-only; queries that write use a new path in the shared workspace. Where
a result can be expressed in SQL, a constant next to the query holds the DuckDB equivalent, which
the tests use as an independent reference implementation.
"""
