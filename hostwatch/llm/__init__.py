"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames; ``jobs`` has the jobs that
apply them to a folder of tables.
"""
