"""Corpus operators for training data: scoring, filtering, de-duplication, packing and archives."""
