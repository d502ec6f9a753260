"""Preparing text corpora for language-model training.

One module per operator, each working on any DataFrame with the named
columns; ``jobs`` applies them to stored tables. Nothing else in the library
imports this package.
"""
