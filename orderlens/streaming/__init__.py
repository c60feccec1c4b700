"""Long-running jobs: stream ingest, the raw archive and detection on a clock."""
