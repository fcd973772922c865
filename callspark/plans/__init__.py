"""End-to-end jobs: loads, incremental scoring, rebuilds and the named queries."""
