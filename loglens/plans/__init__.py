"""Queries over a dataset folder, one function per query taking ``(spark, tables_dir)``, the report
jobs, batch and incremental ingest, and the DuckDB SQL the tests compare the queries with."""
