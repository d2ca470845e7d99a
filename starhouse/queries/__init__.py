"""Job entry points. Each takes ``(spark, data_dir)``, runs on a folder of input tables and returns the result.

Jobs that write use a temporary warehouse in the shared scratch folder; inputs are never modified. Where a result can
be expressed in SQL, the ``<NAME>_SQL`` constant next to the function holds the equivalent DuckDB query, and the tests
compare the two.
"""
