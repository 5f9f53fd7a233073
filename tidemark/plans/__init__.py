"""Jobs over the stored event logs.

Every job is a function ``(spark, folder) -> DataFrame`` reading the tables
it needs from ``folder`` (``<folder>/<table>.parquet``).  Where the result
can be stated in SQL, the module holds that statement as a constant named
for what it computes; the tests run it in DuckDB over the same files and
compare.
"""
