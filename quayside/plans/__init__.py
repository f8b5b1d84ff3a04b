"""Batch jobs.

Each module defines DataFrame transformations, followed by entry points that take
``(spark, data_dir)`` and keyword options. Entry points that produce a report write it under
``output`` (a new shared directory by default) and return the written rows.

The ``*_sql`` modules hold equivalent DuckDB SQL queries, used as reference implementations in tests.
"""
