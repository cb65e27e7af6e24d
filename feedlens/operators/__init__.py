"""Reusable DataFrame operators: keyed aggregation, lookups, top-k, sketches and sinks."""
