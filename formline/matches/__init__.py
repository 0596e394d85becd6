"""Parsing and cleaning of the scraped match table, with one row per team and schedule entry."""
