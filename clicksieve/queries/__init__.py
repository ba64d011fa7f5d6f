"""Predefined queries: functions of ``(spark, data_dir)`` that run one analysis or job with its defaults.

A query that wraps a job runs it to completion in a scratch folder and returns the stored output.
Where the result can be expressed in plain SQL, an unoptimized reference statement in DuckDB's dialect is
defined next to the query. The tests check each query against its reference SQL.
"""
