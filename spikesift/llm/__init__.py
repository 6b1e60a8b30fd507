"""Operators that prepare text corpora for language models: deduplication, scoring, packing, tokenizing."""
