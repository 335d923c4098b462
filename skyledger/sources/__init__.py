"""Observation sources: the weather API, the raw archive and staged Parquet."""
