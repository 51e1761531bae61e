"""Operators for preparing large text corpora: filtering, deduplication, extraction and tokenization."""
