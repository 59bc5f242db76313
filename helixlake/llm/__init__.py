"""Operators for preparing text, vectors and web pages as language-model training data."""
