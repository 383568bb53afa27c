"""Built-in queries and jobs over a directory of source tables.

Each public query function takes `(spark, data_dir)` and returns a DataFrame. Each call uses its own
scratch warehouse, so calls are isolated from each other. The `*_sql` directories next to the
modules contain the equivalent queries in plain DuckDB SQL; see `statements`.
"""
