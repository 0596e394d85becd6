"""Synthetic test data, unoptimized reference implementations and assertion helpers."""
