"""Preparation of text corpora for language-model training: cleaning, deduplication, encoding, packing, archiving."""
