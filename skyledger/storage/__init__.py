"""Folder and Parquet table utilities for any Spark-supported file system."""
