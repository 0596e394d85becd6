"""Incremental updates to stored tables from re-scraped schedule entries."""
