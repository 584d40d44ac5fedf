"""Batch jobs. Each takes a SparkSession and a directory of landing tables and returns a DataFrame.

Jobs that write data take an `output` directory, which defaults to a new one under `spark.checkpoint.dir`. Most modules
have a companion `_sql` module with a reference implementation in plain DuckDB SQL, which the tests compare against.
"""
