"""Data sources and sinks: declared schemas, input tables, append-only logs and keyed tables."""
