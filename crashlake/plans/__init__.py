"""Runnable jobs. Each takes a SparkSession and the folder holding the input
tables, performs its writes to the warehouse, and returns a DataFrame."""
