"""Text corpus preprocessing for language-model training: cleaning, deduplication, scoring and tokenisation.

Operators take documents with a bigint ``doc_id`` and a string ``text``. Both may contain nulls and duplicates, and
other columns may have any name. Each operator documents how it handles these rows.
"""
