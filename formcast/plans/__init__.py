"""Jobs and queries.

A job, named ``run_*``, takes its paths and settings as arguments and writes its output. A query
takes a session and a directory of input tables and returns a DataFrame; any files it writes go to
a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB SQL reference
implementations of the corresponding module's queries, which the tests compare results against.
"""
