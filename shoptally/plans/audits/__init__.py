"""Audits of the input data, the key-value store, and records excluded from the rankings."""
