"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Nothing else in the library depends on this package.
"""
