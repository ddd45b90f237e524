"""Column expressions and small per-sample functions."""
