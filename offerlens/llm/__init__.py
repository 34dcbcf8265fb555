"""Operators that turn a text corpus into training data for language models.

They read documents from the columns `doc_id` (an integer) and `text`. Nothing else in the
library depends on this package.
"""
