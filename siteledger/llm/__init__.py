"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface plus a small function
that applies it to the ``documents`` table of a data set folder.
"""
