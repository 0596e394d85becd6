"""Structured Streaming jobs over the feeds of fetched pages and re-scraped entries.

A scrape can arrive days late and must still be processed, so no job sets an event-time watermark.
Most state is stored in Parquet tables next to each job's checkpoint, where it can grow and be
queried.
"""
