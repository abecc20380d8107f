"""Operators that prepare a text corpus for training language models.

Operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name. Unless
documented otherwise, null text is treated as empty, null IDs are passed through, and duplicate
rows are treated as separate documents. Nothing else in the library imports this package.
"""
