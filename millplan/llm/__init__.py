"""Operators that turn raw pages, texts and embeddings into training data for language models.

This subpackage is optional: it uses the library's shared helpers, but nothing else depends on it.
"""
