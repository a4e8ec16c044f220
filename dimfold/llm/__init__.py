"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents; ``queries`` applies
them to ``documents`` with production settings. Nothing outside this package
imports it.
"""
