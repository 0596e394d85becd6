"""I/O for tables, CSV, HTML and the shared scratch directory."""
