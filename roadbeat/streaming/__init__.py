"""Structured Streaming jobs: replay, ingest, and incremental table updates from the feed.

No job here sets an event-time watermark. Positions can arrive hours late and must still be
included, so results do not depend on how the feed is split into micro-batches.
"""
