"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Each ``x_sql`` module is a DuckDB SQL reference implementation of module ``x``, written for
clarity rather than scale. The tests check that both produce the same results.
"""
