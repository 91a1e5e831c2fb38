"""Preparing text corpora for training: operators over whole document tables.

Every operator takes DataFrames and column names and returns a DataFrame.  Nothing
else in the library depends on this package.
"""
