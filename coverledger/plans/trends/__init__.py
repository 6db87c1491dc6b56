"""Metrics over the full history: cohorts, policies in force, late entries and approximate aggregates."""
