"""Column functions and per-call scorers."""
