"""Batch jobs that can be run by name.

Each job takes a SparkSession and the raw data directory, and returns a DataFrame. Jobs that write
tables also take an ``output_dir``, which defaults to a scratch directory.
"""
