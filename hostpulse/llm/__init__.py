"""Operators that prepare text corpora for language-model training.

Each module holds one operator, a function of DataFrames with its own options,
and a job of (spark, data_dir) that applies it to a whole table.
"""
