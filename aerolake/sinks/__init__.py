"""Writers for Parquet layers, CSV exports and relational serving tables."""
