"""Operators that prepare training data for language models from web-scale text tables."""
