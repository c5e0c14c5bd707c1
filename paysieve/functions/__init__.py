"""Column expressions and helpers for working with wide schemas."""
