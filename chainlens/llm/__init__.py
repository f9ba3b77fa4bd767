"""Operators for preparing text and vectors as language-model training data."""
