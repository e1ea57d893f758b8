"""Preparation of language-model training data: tokens, filtering, deduplication, packing.

Every operator takes whole texts. ``documents`` tables carry ``doc_id`` and ``text``; a null text
counts as empty and a null ``doc_id`` sorts before every other id. Extra columns are ignored
unless an operator says that it keeps them.
"""
