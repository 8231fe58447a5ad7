"""Token-ledger and liquidity-pool analytics on Spark.

Every report is a function from DataFrames to a DataFrame, built from the
operators in :mod:`ledgerlens.operators`.  Job entry points in
:mod:`ledgerlens.plans` take ``(spark, tables_dir)`` and read the input
tables from that folder.
"""

__version__ = "0.1.0"
