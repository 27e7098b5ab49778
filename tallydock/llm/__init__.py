"""Text corpus preparation for language-model training: filter, deduplicate, tokenize and pack.

Documents have an integer ``doc_id`` and a ``text``. Nothing else in the library uses this package.
"""
