"""Predefined queries. Each takes a SparkSession and the source table directory.

Queries that persist tables write them to the store at ``root`` (by default, a new store in the
cluster's checkpoint directory) and return the result read back from it. Models, reports,
quarantined rows and other side outputs can then be read with ``Store(spark, root)``. The ``*_sql``
modules provide equivalent DuckDB SQL queries, used as references in the tests.
"""
