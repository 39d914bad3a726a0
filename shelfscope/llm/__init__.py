"""Preparation of text corpora for language models: cleaning, dedup, search, encoding and formatting."""
