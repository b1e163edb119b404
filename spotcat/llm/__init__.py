"""Operators that prepare text corpora, embeddings and web archives for model training."""
