"""Operators for preparing text corpora and embeddings for language-model training.

Each module holds one operator with a general DataFrame interface; ``jobs``
binds them to stored tables. Nothing else in the library imports this package.
"""
