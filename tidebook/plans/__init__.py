"""Built-in jobs: each takes ``(spark, data_dir)``, reads its input tables and returns a DataFrame.

Jobs that write tables also take an ``output`` directory and, where applicable, an ``environment``.
``output`` defaults to a new directory under ``spark.checkpoint.dir``.

When given an ``environment``, order book and history reports read that environment's stored tables,
and ``data_dir`` is the directory that contains the environment.

Each module has a companion ``*_sql`` module with a reference implementation in plain DuckDB SQL.
These are written for clarity rather than scale, and the tests compare job output against them.
"""
