"""Jobs: each reads the project's tables from a folder and returns the DataFrame it computes.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with defaults.
"""
