"""Batch jobs that read the stored layers, apply operators and commit the results."""
