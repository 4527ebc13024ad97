"""Named queries over a data directory: each is a function of ``(spark, data_dir)`` that returns a DataFrame.

A query backed by a job runs it in a scratch directory and returns the job's output. Where a query can be expressed
in SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent, and the tests compare the two results.
"""
