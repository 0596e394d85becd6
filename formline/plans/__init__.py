"""End-to-end ingest, forecast and report jobs, which exchange data through files."""
