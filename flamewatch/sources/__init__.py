"""Readers for tables and raw comment files, and restart-safe storage for results."""
