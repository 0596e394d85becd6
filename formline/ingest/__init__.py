"""Ingest match rows from stored web pages and archived CSV exports."""
