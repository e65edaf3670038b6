"""Maintenance and audit jobs for the raw and statistics stores."""
