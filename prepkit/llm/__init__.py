"""Preparation of text corpora for training language models.

Mixing sources, sharding, near-duplicate and repeated-passage removal, token
counts, language, toxicity and quality models, document sketches, main text of
web pages, removal of benchmark items, periodic runs and an audit of how sources
differ. ``jobs`` applies each of them to the
tables of a corpus.
"""
