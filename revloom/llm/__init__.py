"""Preparation of text corpora for training: cleaning, deduplication, mixing, packing and sharding."""
