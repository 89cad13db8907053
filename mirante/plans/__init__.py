"""Jobs and reports, organised by domain.

In each package, ``queries`` provides entry points that take a SparkSession and an input folder, and ``duckdb_sql``
holds the equivalent DuckDB queries that the tests use as a reference.
"""
