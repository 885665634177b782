"""Predefined queries: functions that take `(spark, data_dir)` and run a job or report on a retail data extract.

Queries that write data use a new namespace in the shared checkpoint directory. Each module has a matching
`*_sql` module that computes the same results in DuckDB SQL, as an independent cross-check.
"""
