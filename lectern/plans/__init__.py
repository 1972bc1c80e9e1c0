"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write output use a new scratch directory under ``spark.checkpoint.dir``, which is removed when the
application ends. To keep the output, call the job directly or use the CLI. The ``_sql`` modules contain the
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
