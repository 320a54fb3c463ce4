"""Reusable DataFrame operators: surrogate keys, lookups, SCD merges and integrity checks."""
