"""Batch jobs, one per module, grouped by consumer.

Every job module has a transformation from input DataFrames to a DataFrame, and a `run(spark,
data_dir, settings)` entry point that loads its inputs from the warehouse. Jobs that write data
also take an `output` directory, which defaults to a new directory in shared storage.
"""
