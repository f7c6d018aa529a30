"""Skew-resistant query plan patterns shared by the corpus operators."""
