"""Domain logic, with one package per subject area.

Each package has modules of DataFrame transformations. ``jobs`` reads input directories, publishes
tables and writes quality reports. ``queries`` exposes each result as a function of a SparkSession
and a directory of input tables. ``sql`` implements the same results independently in DuckDB SQL,
as a reference for the tests.
"""
