"""Reusable DataFrame operators: deduplication, size-checked joins, quality checks, components."""
