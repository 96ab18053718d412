"""Operators that prepare text and web pages as language-model training data."""
