"""Predefined jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept an
``output`` directory, which defaults to a new directory in the shared workspace.
"""
