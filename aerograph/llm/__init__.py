"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and a job ``(spark, folder)`` that
applies it to a whole table.  Nothing else in the library imports this package.
"""
