"""Batch jobs.

Every job takes a SparkSession and a data folder and returns a DataFrame. Jobs that write output
also take an `output_dir`, which defaults to a new folder under `spark.checkpoint.dir`.
"""
