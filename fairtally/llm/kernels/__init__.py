"""Vectorised kernels that run on Arrow batches inside Spark tasks."""
