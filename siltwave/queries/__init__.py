"""Named queries: each takes (spark, folder of '<table>.parquet') and returns a DataFrame.

Modules group them by subject.  Next to each query sits, where one exists,
a DuckDB statement over the same tables (registered as views under their
names) that states what the query returns; the tests compare the two.
"""
