"""Readers for the raw text exports and the CSV report sink."""
