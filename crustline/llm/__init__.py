"""Corpus preparation for language model training: filter, deduplicate, tokenise and pack.

Unless documented otherwise, operators take a DataFrame with integer ``doc_id`` and string ``text``.
"""
