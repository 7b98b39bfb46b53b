"""Estimates from sketches and samples, for when exact answers need too much memory or time."""
