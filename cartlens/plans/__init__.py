"""End-to-end jobs: each reads the shop's tables from one folder and returns a DataFrame.

Every job is a function of ``(spark, base_dir, **parameters)``. Where a job's result
can be stated in SQL, a reference query over the same tables sits beside it as a
module constant ending in ``_SQL``; the test suite runs it with DuckDB and compares.
"""
