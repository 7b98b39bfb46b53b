"""Shopper journey reports: visits, paths to purchase, and product co-occurrence."""
