"""Batch jobs and reports.

Each provides a function over DataFrames or tables, and a `(spark, data_dir)` entry point that
runs it on a directory of Parquet datasets.
"""
