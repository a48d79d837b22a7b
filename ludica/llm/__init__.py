"""Preparing text corpora for language-model training.

Each module holds one operator, which takes and returns DataFrames, and the
report that applies it to a folder's ``documents`` (or ``embeddings``) table.
Nothing else in the library depends on this package.
"""
