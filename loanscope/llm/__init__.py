"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to DataFrames.
"""
