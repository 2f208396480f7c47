"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns its result. Jobs that write tables also accept an ``output_dir``,
which defaults to a new directory under the cluster's checkpoint directory. Each module has a companion ``*_sql.py``
with a reference implementation in plain DuckDB SQL, which the tests compare the jobs against.
"""
