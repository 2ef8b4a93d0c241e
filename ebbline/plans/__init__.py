"""Named queries. Each takes a SparkSession and a directory containing the five input tables.

Queries run with the default settings. Those that wrap a job write its tables to a scratch directory
and return its result; call the job directly to keep the tables or to override its settings.
"""
