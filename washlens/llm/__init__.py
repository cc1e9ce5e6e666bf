"""Preparing text and vectors for training language models: cleaning, deduplication, mixing, tokens."""
