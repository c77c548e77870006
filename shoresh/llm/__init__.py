"""Operators for preparing language-model training data: search, scoring, de-duplication, tokens and packing."""
