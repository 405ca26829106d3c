"""Operators that turn a corpus of documents into training data for language models.

A document is a row with an integer ``doc_id`` and a ``text``. Unless documented otherwise, null
text is treated as empty, words are delimited by ASCII whitespace, and extra columns do not affect
results, regardless of their names. The rest of the library does not depend on this package.
"""
