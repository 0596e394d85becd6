"""Data quality checks and profiling for scraped rows, run before model training."""
