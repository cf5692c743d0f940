"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and column names and returns a DataFrame; the
``run_*`` functions apply one to a folder of tables. Nothing outside this
subpackage depends on it.
"""
