"""Preparing text and vectors for language-model training.

Every operator takes and returns DataFrames.  ``jobs`` applies each of them to
the tables of a folder.  Nothing else in the library imports this package.
"""
