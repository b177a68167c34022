"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. A *word* is a
run of characters other than ASCII whitespace. Nothing else in the library depends on this package.
"""
