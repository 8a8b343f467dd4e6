"""Predefined jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that also write datasets take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job's result can be expressed in SQL, the adjacent ``sql`` directory
contains a DuckDB reference query, and the tests validate the job against it.
"""
