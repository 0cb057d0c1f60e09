"""Built-in queries over a directory containing the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take
``output``, which defaults to a new location in the shared checkpoint directory.

Queries with an exact expected result have a ``*_SQL`` constant with equivalent DuckDB SQL, written
over views named after the tables. The tests check each such query against its reference SQL.
"""
