"""Incremental versions of the cleaning and the running aggregates."""
