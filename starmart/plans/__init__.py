"""Whole jobs: each reads the raw tables from a data folder and runs an operator chain.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; parameters such as the
reporting date have keyword defaults.
"""
