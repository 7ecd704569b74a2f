"""Ready-to-run jobs: each takes a session and the folder holding the landed
tables (``<folder>/<table>.parquet``) and returns the result DataFrame."""
