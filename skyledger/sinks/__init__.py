"""Data sinks: the serving tables, a relational database and the archive mirror."""
