"""Operators that prepare large text collections as training data for language models."""
