"""Batch jobs, grouped by subject area.

A job is a function that takes ``(spark, source)`` and returns a DataFrame. Most also take a ``config``,
and those that write output take a ``target`` directory. The ``.sql`` file named after a job is its
plain SQL reference implementation, which the tests compare it against.
"""
