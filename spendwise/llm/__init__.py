"""Operators that turn a crawled document corpus into language-model training data."""
