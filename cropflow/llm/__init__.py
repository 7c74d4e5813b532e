"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents or vectors:
quality rules, toxicity, language, personal data, near copies, tokenised
storage, piece encoding, packing, sharding and nearest neighbours. ``jobs``
applies them to the tables of a data folder.
"""
