"""Batch jobs and reports.

A job (``run_*``, ``merge_*``) takes its input and output paths. A query takes ``(spark, data_dir)``, where
``data_dir`` contains one ``<table>.parquet`` per input, and returns a DataFrame. A query that runs a job gives it
a new scratch directory under ``spark.checkpoint.dir`` and returns the job's output.
"""
