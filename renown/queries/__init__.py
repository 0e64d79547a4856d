"""Predefined queries over a directory of input tables.

Each takes ``(spark, sf_dir)``, where ``sf_dir`` holds one ``<table>.parquet`` per input table.
The ``*_sql`` modules provide equivalent DuckDB SQL to validate the results independently.
"""
