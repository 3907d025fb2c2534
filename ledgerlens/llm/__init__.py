"""Operators that prepare text corpora for training language models.

Every operator takes a table of documents (``doc_id``, ``text`` and any other
columns) and returns a DataFrame.  Nothing outside this package depends on it.
"""
