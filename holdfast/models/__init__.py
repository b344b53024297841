"""Classifier training with MLlib, and the boosted-tree format used for storage and serving."""
