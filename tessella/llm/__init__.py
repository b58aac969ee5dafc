"""Operators for preparing language-model training data, and the jobs built on them."""
