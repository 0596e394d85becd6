"""Forecast post-processing: export, reporting, evaluation and serving."""
