"""Preparation of text corpora for training language models: cleaning, deduplication, tokens and chat data."""
