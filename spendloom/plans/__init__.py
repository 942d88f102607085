"""Batch jobs that read inputs, compose operators, publish outputs and return their main table.

Every job takes `(spark, data_dir)`. Jobs that publish also take `out_dir`, the root of a
`Workspace`, which defaults to a new directory on shared storage. Each module lists its jobs in
`__all__`. Its other public functions are stages, which operate on a `Workspace` and can be
scheduled separately. The `*_sql` modules contain equivalent DuckDB queries, which the tests use
as reference results.
"""
