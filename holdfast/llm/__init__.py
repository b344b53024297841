"""Text corpus preparation for language model training. No other holdfast package depends on it."""
