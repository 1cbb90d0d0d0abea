"""Batch jobs over the input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Job settings are extra arguments.
A job that writes tables also takes an ``output`` directory; see ``sources.store.Store``.
"""
