"""Readers of the raw inputs and the CSV sink."""
