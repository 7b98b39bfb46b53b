"""Readers for the typed tables and for raw JSON-lines files."""
