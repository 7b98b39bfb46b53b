"""Ranking and audience trends by UTC day and week."""
