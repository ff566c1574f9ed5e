"""Named queries and jobs over a warehouse folder.

Every query function takes ``(spark, root)``, where ``root`` holds one
Parquet dataset per table, and returns a lazy DataFrame.  Where a query's
result can be stated in SQL, the module keeps that SQL next to the query
as ``<NAME>_SQL``; it runs on DuckDB over the same tables and the test
suite compares the two.
"""
