"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``
column, treats null text as empty, and ignores all other columns regardless of their names.
"""
