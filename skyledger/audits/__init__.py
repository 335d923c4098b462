"""Data quality audits for requests, the archive, staged data and serving tables."""
