"""DataFrame operators: validation, cleaning, deduplication, scoring, summaries and reports."""
