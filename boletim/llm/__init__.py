"""Operators that prepare text, conversations and vectors for training.

Each module holds one operator: a general function on DataFrames plus a job of
``(spark, data_dir)`` that applies it to the tables of a folder.
"""
