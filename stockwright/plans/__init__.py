"""Predefined queries. Each takes a SparkSession and a warehouse directory and returns a DataFrame.

Queries never modify that directory. Those that involve a job or a stream act as a dry run: they
run it in full against a sandbox of the warehouse and return the output published there.

Each module has a companion ``<module>_sql`` with an independent reference implementation in
DuckDB SQL; the tests compare the two.
"""
