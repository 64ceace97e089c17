"""Built-in jobs that run on a data directory using the stored model's training settings.

Every job is a function ``job(spark, data_dir)`` that returns a DataFrame. Jobs that write output also take
an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a companion
``<name>_sql`` module with equivalent DuckDB queries for the jobs that can be expressed in SQL.
"""
