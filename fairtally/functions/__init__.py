"""Column expressions and NumPy kernels that run inside Spark tasks.

Expressions are built as SQL strings, so each takes a single JVM call regardless of its size.
"""
