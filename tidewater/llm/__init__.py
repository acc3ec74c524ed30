"""Operators for preparing language-model training text, each a job over a table of documents.

Nothing else in the library imports this subpackage. ``jobs`` holds the queries, the other
modules one operator each, ``common`` what they share.
"""
