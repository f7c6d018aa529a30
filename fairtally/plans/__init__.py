"""Scalable query plan helpers: size-checked broadcasts, checkpoints and running totals."""
