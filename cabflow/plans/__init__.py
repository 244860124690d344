"""Whole jobs over a folder of tables, each a function of ``(spark, folder)``.

Most modules keep DuckDB SQL beside a query (``*_SQL``) that states the same
result over views of the tables; the tests compare the two.
"""
