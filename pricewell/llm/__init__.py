"""Preparing text corpora for language-model training: filters, deduplication, formatting and packing."""
