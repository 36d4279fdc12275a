"""Preparation of text corpora for training language models.

One module per job: sharding, document fingerprints, line and substring
deduplication, language identification, tokenization, licence scans, source
mixing, near-duplicate detection and nearest-code search.  ``queries`` applies
each of them to a folder of tables.
"""
