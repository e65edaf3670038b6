"""Produce and consume position messages, and import and export positions as CSV."""
