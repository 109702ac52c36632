"""Preparing text for training language models: deduplication, filtering, scoring and mixing."""
