"""Runnable jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new subdirectory of the
shared directory. Where a result can be expressed in SQL, the job's sibling ``_sql`` module provides
a reference query for the tests to compare against.
"""
