"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of input tables.

Each runs an operator or a job with its input tables and default parameters. Jobs write to a working
copy in scratch space, never to ``data_dir``. Where a result can be expressed in plain SQL, the
equivalent DuckDB SQL is defined next to the query, and the tests check that their results match.
"""
