"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, runs one job over the whole tables and returns its result."""
