"""aerolake: aircraft-tracking (ADS-B) analytics on Spark.

Landed 5-second snapshots of the sky are decoded, flattened into one report per
aircraft per snapshot, normalised into day-partitioned silver and gold tables, and
answered as DataFrame queries: which aircraft were seen, where they went, their top
altitude and speed, emergencies, hours flown and CO2 emitted.

Subpackages:

* ``functions``  -- Column expressions (number parsing, UTC days, ids, rounding, URLs).
* ``sources``    -- readers for snapshot files, registry lines, fuel documents,
  listing pages, CSV, JDBC and HTTP landing.
* ``operators``  -- DataFrame -> DataFrame transforms and aggregates.
* ``sinks``      -- Parquet layer writers: partition replace, write-if-absent, upsert.
* ``plans``      -- pipelines composed from the above, and one job per query that
  takes ``(spark, table_dir)``.
* ``streaming``  -- Structured Streaming versions of the incremental loads.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
