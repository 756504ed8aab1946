"""Preparing text corpora for language-model training: tokenising, deduplicating, scoring, packing and search."""
