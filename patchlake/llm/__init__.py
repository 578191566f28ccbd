"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
them to the corpus tables. Nothing else in the library imports this package.
"""
