"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its result as a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory in the shared scratch space.
"""
