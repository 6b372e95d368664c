"""Entry points that run each of the library's jobs on a folder of Parquet tables: ``query(spark, data_dir)``.

The input folder is never modified. Queries that change stored data operate on a copy in an isolated workspace,
so they double as dry runs. The ``*_sql`` modules provide equivalent DuckDB SQL where the result is expressible in SQL.
"""
