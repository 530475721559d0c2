"""Operators on DataFrames: projections, aggregations, checks, sinks."""
