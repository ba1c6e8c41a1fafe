"""End-to-end jobs that run on a directory of input tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write data also accept
``output``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain DuckDB
reference queries that the tests compare with the results of the corresponding jobs.
"""
