"""sluice: land raw CSV and JSON files into clean, auditable Spark tables.

The library turns landed text files into typed tables without losing a line:
malformed records and drifted fields are rescued instead of dropped, loads
are incremental and restartable, dimensions are maintained as type 1, 2 or 3
slowly changing dimensions, and tables are laid out (partitioned, compacted,
clustered) for cheap reads.  Everything is expressed with the DataFrame,
Spark SQL and Structured Streaming APIs over Parquet.
"""

__version__ = "0.1.0"
