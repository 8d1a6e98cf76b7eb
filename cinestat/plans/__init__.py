"""The analytical queries and end-to-end jobs.

Each module holds DataFrame-level functions (tables in, DataFrame out) and query functions of
``(spark, data_dir, **parameters)`` that read the named Parquet tables of ``data_dir``. Where a
query's answer can be stated in plain SQL, a ``*_SQL`` constant beside it states it for DuckDB
over views named like the tables; the tests compare the two.
"""
