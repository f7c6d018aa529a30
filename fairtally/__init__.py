"""Fair k-center clustering and frequent and distinct items in streams, on Apache Spark."""

__version__ = "0.1.0"
