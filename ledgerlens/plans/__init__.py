"""Reports and jobs.

Each module holds DataFrame-level report functions, job entry points taking
``(spark, tables_dir)`` and, where a report's result can be stated in plain
SQL, that SQL as a constant so tests can run it on DuckDB and compare.
"""
