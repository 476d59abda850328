"""Predefined jobs, with one package per domain.

Every job is a function that takes ``(spark, input_dir)`` and returns its main result. Jobs that also publish reports
or files take an ``output_dir``; see ``tablelearn.sources.outputs``. A ``.sql`` file next to a job is an independent
DuckDB reference implementation that the tests compare the job's output against.
"""
