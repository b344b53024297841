"""Batch jobs that chain operators from a source to a stored result."""
