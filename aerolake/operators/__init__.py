"""DataFrame -> DataFrame transforms and aggregates over reports, files and tables."""
