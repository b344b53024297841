"""Column expressions and executor-side array helpers. Nothing in this package reads data."""
