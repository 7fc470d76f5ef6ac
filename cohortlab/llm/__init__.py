"""Text corpus preparation for language-model training: filtering, deduplication, scoring, tokenization and packing.

Operators take a DataFrame with an integer id column and a text column, by default ``doc_id`` and ``text``.
Nothing else in the library depends on this subpackage.
"""
