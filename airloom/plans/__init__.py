"""Named queries over a directory of tables, each a function ``(spark, data_dir) -> DataFrame``.

Queries that write output use a scratch directory. To keep the output, run the underlying job.

Queries that can be expressed in plain SQL are followed by a ``*_SQL`` constant. This is a simple
DuckDB reference implementation, not designed to scale, that the tests compare results against.
"""
