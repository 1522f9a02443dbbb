"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Operators select their input columns by name, so
extra columns never cause name collisions. Nothing else in podsift imports this package.
"""
