"""Incremental loads and running aggregates over a landing folder of trip files."""
