"""Whole jobs and named queries over a folder of domain tables.

Every query function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that persist
their outputs write under the session's shared storage folder and return what they wrote.
"""
