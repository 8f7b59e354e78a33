"""Named jobs.  Each public job function takes ``(spark, tables_dir)`` - the folder that
holds the lake's Parquet tables - and returns a DataFrame.  Where a job's result can be
stated in plain SQL, the module holds that SQL (DuckDB dialect, tables as views under
their names) as a constant named for what it computes; the tests compare the two."""
