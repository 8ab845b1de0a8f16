"""Predefined queries. Each takes a SparkSession and the directory of landed tables, and returns a DataFrame.

Queries run the jobs and operators on those tables with default settings. Jobs that write tables are given a new
directory under ``spark.checkpoint.dir``; call the job directly to choose the output location.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, and the tests compare their results.
"""
