"""Batch and streaming event analytics on Spark."""

__version__ = "0.2.0"
