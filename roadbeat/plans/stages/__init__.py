"""Standalone jobs for each stage of publishing, ingestion and reporting.

Use these to inspect a stage's intermediate output when debugging a report. They run the same code
as the full jobs.
"""
