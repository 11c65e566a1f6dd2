"""Operators that turn a table of documents into training data for language models.

They take a DataFrame with ``doc_id bigint`` and ``text string``. Unless documented otherwise, null
text is treated as empty, rows with null or duplicate ids are processed as ordinary documents, extra
columns may have any names, and empty input produces an empty result.
"""
