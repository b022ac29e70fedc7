"""Data sources and sinks: input tables, write-once outputs and external services."""
