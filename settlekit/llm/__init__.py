"""Preparing text corpora for training language models: de-duplication, filters, mixing, packing."""
