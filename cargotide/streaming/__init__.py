"""Structured Streaming jobs.

A job (``run_*``) takes its input and output paths and a :class:`~cargotide.streaming.runner.Run`. A query
takes ``(spark, data_dir)``, runs its job over all data in that directory and returns the job's output.
"""
