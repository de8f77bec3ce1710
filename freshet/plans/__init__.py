"""Batch jobs, organized by domain.

A job is a function of ``(spark, input_dir, output_dir=None, ...)`` that returns its result. It is
a thin I/O and logging layer around DataFrame transformations, which can also be used on their own.
Each domain's ``sql`` module provides equivalent DuckDB queries, which the tests use as reference
implementations.
"""
