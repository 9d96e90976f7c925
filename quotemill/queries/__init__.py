"""Job entry points that take a SparkSession and a directory of Parquet tables and return a result.

The input directory is read-only. Jobs that write get an isolated warehouse in the cluster's shared
directory, seeded from the input tables. Each module has a companion ``<module>_sql`` with equivalent
DuckDB SQL, which serves as documentation and as the reference implementation in tests.
"""
