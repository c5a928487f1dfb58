"""Predefined queries over an input folder: functions that take ``(spark, folder)`` and return a DataFrame.

Queries that write tables start from an empty warehouse in a new folder under ``spark.checkpoint.dir``
and read their results back from it. ``sql/`` contains the plain SQL equivalents used by the tests.
"""
