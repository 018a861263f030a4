"""Structured Streaming runners and jobs that reuse the batch transformations."""
