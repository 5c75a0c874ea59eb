"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. They read no other columns
unless documented, so extra columns never cause name collisions. Null text is treated as empty, long texts are never
truncated, and empty input produces empty output. Each operator documents its handling of null
and duplicate ids. Nothing else in the library imports this package.
"""
