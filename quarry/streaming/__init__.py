"""Structured Streaming jobs: continuous upload ingestion, hourly item revenue
and request scoring.  Each keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off without losing or repeating input."""
