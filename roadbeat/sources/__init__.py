"""Data sources and sinks: tables, topics, stores and CSV exports."""
