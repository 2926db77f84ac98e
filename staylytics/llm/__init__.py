"""Operators of a training-data pipeline over tables of documents and web pages.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a data folder.  Nothing else in the package imports this subpackage.
"""
